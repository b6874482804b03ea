"""Bounded samples of labelled documents for training small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pagegraph.session import drop_work_tables, write_table_once

#: Steps in which a label's share of sampled rows is set.
_STEPS = 1 << 30


def sample_per_label(docs: DataFrame, text_col: str, label_col: str, most: int, labels: DataFrame | None = None, id_col: str = "doc_id") -> list[Row]:
    """About ``most`` different texts of each label, or all where there are fewer, as (text, label).

    Labels are a column of ``docs``, or of ``labels`` under the same ``id_col``.  Texts are
    chosen by their hash, so the same table gives the same sample wherever it runs.  Copies
    count once and take no other text's place.  Never more than ``most`` plus six standard
    deviations.  Only hashes are joined and counted; then the chosen texts are fetched.
    """
    key = F.col(id_col).alias("id") if labels is not None else F.col(label_col).alias("label")
    texts = docs.where(F.col(text_col).isNotNull()).select(key, F.col(text_col).alias("text"), F.xxhash64(text_col, F.lit(11)).alias("place"))
    known = texts if labels is None else texts.join(labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")), "id")
    known = write_table_once(known.select("place", "label").where("label is not null").distinct(), "labelled")
    share = F.lit(0)
    for label, n in known.groupBy("label").count().collect():
        share = F.when(F.col("label") == F.lit(label), int(min(1, most / n) * _STEPS)).otherwise(share)
    chosen = known.where(F.pmod("place", F.lit(_STEPS)) < share)
    found = texts.select("place", "text").join(F.broadcast(chosen), "place").select("text", "label").distinct().collect()
    drop_work_tables(known)
    return sorted(found, key=lambda r: (str(r.label), r.text))
