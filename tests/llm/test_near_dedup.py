"""Near-duplicates among rows that repeat an id."""

from __future__ import annotations

from pagegraph.llm import near_dedup


def _family(name: str, members: int) -> list[str]:
    """Texts of 200 four-word shingles each, of which they share 186."""
    shared = [f"{name}{k}" for k in range(189)]
    return [" ".join(shared + [f"{name}own{m}x{k}" for k in range(14)]) for m in range(members)]


def test_repeated_rows_stay_in_a_large_family(spark):
    rows = list(enumerate(_family("a", 13)))
    docs = spark.createDataFrame(rows + [rows[5], rows[9], rows[9]], "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, shingle_words=4).collect()
    assert len(found) == 16
    assert {(r.n_shingles, r.component_id) for r in found} == {(200, 0)}
    assert [r.doc_id for r in near_dedup.drop_near_duplicates(docs, shingle_words=4).collect()] == [0]


def test_an_id_with_two_texts_joins_both_families(spark):
    rows = list(enumerate(_family("a", 13))) + [(k + 12, text) for k, text in enumerate(_family("b", 13))]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4).collect()
    assert len(found) == 26
    assert {r.component_id for r in found} == {0}
