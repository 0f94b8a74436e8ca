"""Best-fit packing of tokenised documents into training sequences.

Only the histogram of piece lengths (at most one count per possible length) reaches the Spark
driver. There, patterns of few documents that fill a sequence are enumerated, non-negative
least squares fits how often each repeats, and the rounded repeats are packed; what is left
goes to the fullest sequence with room, many equal pieces at a time. The plan then says for
the n-th piece of each length which sequence and offset it gets.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from oddsmith.llm.byte_bpe import loaded
from oddsmith.llm.common import landed, read_shipped_file, text_slices

SLICES = 256
"""Parts into which pieces of one length are dealt while they are numbered."""

Group = tuple[int, tuple[int, ...]]
"""A number of equal sequences and the lengths of the pieces that each holds."""


def cut_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenises whole texts, adds ``end_id`` and cuts documents longer than ``capacity``.

    The first piece of a cut document takes the remainder and may be shorter; all others are
    full. Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (over packed
    little-endian unsigned 32-bit ids). Null text counts as empty: one piece with ``end_id``.
    """
    content = read_shipped_file(documents.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4")
    schema = T.StructType(
        [T.StructField("doc_id", documents.schema["doc_id"].dataType), T.StructField("piece", T.IntegerType())]
        + [T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32")]
    )

    def cut(batches):
        bpe = loaded(content.value)
        for batch in text_slices(batches):
            rows = []
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.concatenate([bpe.encode(text or ""), end])
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(key, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(edges, edges[1:]))]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64()))], schema.names)

    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def plan_sequences(histogram: Mapping[int, int], capacity: int = 2048) -> list[Group]:
    """Packs ``{length: count}`` into few sequences, as groups of equally filled ones.

    The number of groups depends on the number of lengths, not on the counts. Fitted patterns
    are used only where they need no more sequences than best fit alone.
    """
    plain = _best_fit(dict(histogram), capacity)
    fitted = _fitted_patterns(histogram, capacity)
    left = dict(histogram)
    for repeats, lengths in fitted:
        for length in lengths:
            left[length] -= repeats
    mixed = fitted + _best_fit(left, capacity)
    return min(mixed, plain, key=lambda groups: sum(n for n, _ in groups))


def _fitted_patterns(histogram: Mapping[int, int], capacity: int, partners: int = 24, sweeps: int = 40) -> list[Group]:
    """Patterns of two or three lengths that fill a sequence exactly, with repeat counts from
    non-negative least squares by coordinate descent, rounded down to what the counts allow."""
    present = sorted((n for n, count in histogram.items() if count > 0 and n < capacity), reverse=True)
    known = set(present)
    middle = present[:: max(1, len(present) // partners)]
    patterns = sorted(
        {tuple(sorted((a, b), reverse=True)) for a in present if (b := capacity - a) in known}
        | {tuple(sorted((a, b, c), reverse=True)) for a in present for b in middle if (c := capacity - a - b) in known}
    )
    residual = np.zeros(capacity + 1)
    for length in present:
        residual[length] = histogram[length]
    uses = [[(n, p.count(n)) for n in dict.fromkeys(p)] for p in patterns]
    repeats = [0.0] * len(patterns)
    residual = residual.tolist()
    for _ in range(sweeps):
        for j, use in enumerate(uses):
            step = sum(residual[n] * k for n, k in use) / sum(k * k for _, k in use)
            if step < 0 and not repeats[j]:
                continue
            new = max(0.0, repeats[j] + step)
            for n, k in use:
                residual[n] -= (new - repeats[j]) * k
            repeats[j] = new
    left = dict(histogram)
    groups = []
    for j in sorted(range(len(patterns)), key=lambda j: -repeats[j]):
        whole = min(int(repeats[j]), *(left[n] // k for n, k in uses[j]))
        if whole:
            groups.append((whole, patterns[j]))
            for n, k in uses[j]:
                left[n] -= whole * k
    return groups


def _best_fit(histogram: dict[int, int], capacity: int) -> list[Group]:
    """Best-fit decreasing on counts: pieces of one length go, all at once, to the sequences
    with the least room that takes them."""
    room: dict[int, list[Group]] = {}
    for length in sorted((n for n, count in histogram.items() if count > 0), reverse=True):
        count = histogram[length]
        while count:
            space = min((r for r in room if r >= length), default=None)
            if space is None:
                each = capacity // length
                full, rest = divmod(count, each)
                for number, held in ((full, each), (1, rest)):
                    if number and held:
                        room.setdefault(capacity - held * length, []).append((number, (length,) * held))
                break
            number, lengths = room[space].pop()
            each = min(space // length, max(1, count // number))
            used = min(number, count // each)
            if used < number:
                room[space].append((number - used, lengths))
            if not room[space]:
                del room[space]
            room.setdefault(space - each * length, []).append((used, lengths + (length,) * each))
            count -= used * each
    return [group for groups in room.values() for group in groups]


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Needs ``doc_id``, ``piece`` and ``length``; other columns are kept. Each sequence is filled
    without gaps from 0. Repeated rows are packed each for itself; an empty table gives none.
    """
    pieces = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SLICES)))
    counts = pieces.groupBy("length", "slice").count()
    starts = counts.withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("slice")) - F.col("count")).drop("count")
    histogram = {int(r["length"]): r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = _slots(plan_sequences(histogram, capacity))

    number = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("number", number).join(starts, ["length", "slice"]).withColumn("rank", F.col("number") + F.col("before"))
    ranked = ranked.drop("slice", "number", "before")
    schema = T.StructType([f for f in ranked.schema if f.name != "rank"] + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches):
        for batch in batches:
            sequence, offset = _place(slots, batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            kept = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"])

    return ranked.mapInArrow(place, schema)


def _slots(groups: list[Group]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, offset), one per place in a group."""
    slots: dict[int, list] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for number, lengths in groups:
        offset = 0
        for length in lengths:
            first = taken.get(length, 0)
            slots.setdefault(length, []).append((first, sequence, offset))
            taken[length] = first + number
            offset += length
        sequence += number
    return {length: np.array(rows, dtype=np.int64) for length, rows in slots.items()}


def _place(slots: dict[int, np.ndarray], lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
    for length in np.unique(lengths):
        here = lengths == length
        table = slots[int(length)]
        row = table[np.searchsorted(table[:, 0], ranks[here], side="right") - 1]
        sequence[here] = row[:, 1] + ranks[here] - row[:, 0]
        offset[here] = row[:, 2]
    return sequence, offset


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Tokenises, cuts and packs whole documents. Pieces are written once to the shared
    checkpoint folder, as planning and placing both read them."""
    return pack(landed(cut_pieces(documents, tokenizer_file, capacity), "pieces"), capacity)
