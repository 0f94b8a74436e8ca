"""Configuration of one election: side names, title markers and alias rules.

Everything that is specific to one election lives here, so the operators stay generic.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ElectionPreset:
    # Market titles: a market is a contest market when its name contains the prefix and
    # matches the pattern (a regular expression; the trailing '?' makes the 'n' optional).
    title_prefix: str = "Which party will win"
    title_pattern: str = "2028 presidential election?"
    # Regular expression that ends the contest name inside a title.
    title_end_pattern: str = "in the 2028 presidential election?"
    # Literal fixes applied to titles before the contest is cut out.
    title_fixes: tuple[tuple[str, str], ...] = (("in the  2028", "in the 2028"),)
    # Market contract name -> side, applied left to right as substring replacements.
    market_side_rules: tuple[tuple[str, str], ...] = (("Summit", "Quill"), ("Harbor", "Marlow"))
    # Odds board party label -> side; longer labels come before their prefixes.
    odds_side_rules: tuple[tuple[str, str], ...] = (
        ("Summits", "Quill"),
        ("Summit", "Quill"),
        ("Harbors", "Marlow"),
        ("Harbour", "Marlow"),
        ("Harbor", "Marlow"),
    )
    # Odds board state text -> contest name.
    odds_state_rules: tuple[tuple[str, str], ...] = (("-", " "),)
    # Board lines that only separate blocks carry this answer.
    separator_answer: str = "\n\n"
    # Poll rows of this pollster are left out of the latest-poll pick.
    excluded_pollster: str = "PanelPulse Online"
    # The two main sides; the first is the Harbor side scored against outcomes.
    harbor_side: str = "Marlow"
    summit_side: str = "Quill"
    # Full candidate names used by the published polling averages.
    average_name_recode: dict[str, str] = field(
        default_factory=lambda: {"Adrienne C. Marlow": "Marlow", "Tobias Quill": "Quill"}
    )
    # Model A branch used for the report.
    model_a_branch: str = "standard"
    model_a_polls_only_branch: str = "polls-only"
    # Member of a model B archive holding the topline CSV (note the double slash).
    model_b_member: str = "output/site_data//state_averages_and_predictions_topline.csv"
    # Campaign calendar.
    campaign_start: str = "2028-06-01"
    election_day: str = "2028-11-07"

    @property
    def main_sides(self) -> tuple[str, str]:
        return (self.harbor_side, self.summit_side)


DEFAULT_PRESET = ElectionPreset()
