"""Spellings of made-up places, mapped to their codes."""

from oddsmith.plans.crosswalk import contest_crosswalk


def test_spellings_meet_their_jurisdiction(spark):
    places = [("NVEL", "North-Velmora", "state", None), ("NVEL-02", "North-Velmora District 2", "district", "NVEL"), ("AAAA", "Twin", "state", None), ("BBBB", "TWIN ", "state", None), ("CEDI", "Édi 007", "state", None)]
    jurisdictions = spark.createDataFrame(places, "code string, name string, kind string, parent_code string")
    names = {
        "nvel": ("NVEL", "matched"),
        "north velmora": ("NVEL", "matched"),
        " NORTH - velmora\n": ("NVEL", "matched"),
        "North Velmora CD-2": ("NVEL-02", "matched"),
        "North-Velmora CD-002": ("NVEL-02", "matched"),
        "NVEL 2": ("NVEL-02", "matched"),
        "NVEL2": (None, "unknown"),
        "twin": (None, "ambiguous"),
        "édi 7": ("CEDI", "matched"),
        "edi 7": (None, "unknown"),
        "": (None, "unknown"),
    }
    spelled = spark.createDataFrame([(n,) for n in [*names, "nvel", None]], "state string")
    found = contest_crosswalk({"polls": spelled, "odds": spelled}, jurisdictions).collect()
    assert len(found) == 2 * len(names)
    assert all((r.code, r.status) == names[r.raw_name] for r in found)
