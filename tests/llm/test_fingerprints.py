import pytest
import xxhash
from pyspark.sql.functions import col, when

from tablelearn.llm.fingerprints import compare_versions, diff_fingerprints
from tablelearn.sources.tables import create_small_df
from tests.comparing import collect_records
from tests.llm.samples import EDGE_CASE_TEXTS, split_words, with_clashing_columns


def numbered(start: int, stop: int) -> str:
    return "\n".join(f"paragraph {i}" for i in range(start, stop))


def digests(text: str | None) -> set[int]:
    lines = filter(split_words, (text or "").split("\n"))
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), signed=True)
        for line in lines
    }


def test_peeling_decoder_recovers_exact_paragraph_diff(spark):
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    pairs += [
        (numbered(0, 2000), numbered(shift, 2000 + shift)) for shift in (1, 7, 40, 5000)
    ]
    versions_df = with_clashing_columns(
        create_small_df(spark, pairs, "text string, new string")
    )
    rows = collect_records(compare_versions(versions_df, ["new"]))
    assert (
        len(rows) == len(pairs) and len({len(row["fingerprint"]) for row in rows}) == 1
    )
    for row in rows:
        old, new, changes = (
            digests(row["text"]),
            digests(row["new"]),
            row["new_changes"],
        )
        assert (changes["removed"], changes["added"]) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert changes["likeness"] == pytest.approx(
            1 - len(old ^ new) / max(1, len(old | new))
        )
        assert (row["fingerprint"] == row["new_fingerprint"]) == (old == new)
        assert changes["complete"] and changes["cells"] > len(old ^ new)


def test_stored_fingerprints_decode_small_diffs_and_flag_large_diffs_incomplete(spark):
    pairs = [
        (shift, numbered(0, 2000), numbered(shift, 2000 + shift))
        for shift in (0, 2, 500)
    ]
    versions_df = create_small_df(spark, pairs, "shift int, text string, new string")
    stored_fingerprint = when(col("shift") > 0, col("fingerprint"))
    diff_col = diff_fingerprints(stored_fingerprint, "new_fingerprint").alias("again")
    compared_df = compare_versions(versions_df, ["new"]).select(
        "shift", "new_changes", diff_col
    )
    missing, small, large = sorted(compared_df.collect())
    assert missing.again is None
    assert small.again == small.new_changes and small.again.cells == 24
    assert not large.again.complete and large.again.likeness is None


def test_empty_input_returns_no_rows(spark):
    assert compare_versions(
        create_small_df(spark, [], "text string, new string"), ["new"]
    ).isEmpty()
