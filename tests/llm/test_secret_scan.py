"""Random strings of every class of characters, beside ordinary long words and numbers."""

from __future__ import annotations

import random
import string
from collections import Counter
from math import log2

import pytest
from pyspark.sql import functions as F

from pagegraph.llm import secret_scan

CLASSES = {"digits": string.digits, "hex": "0123456789abcdef", "small": string.ascii_lowercase, "letters": string.ascii_letters, "mixed": string.ascii_letters + string.digits}
ORDINARY = """
    internationalization counterrevolutionaries antidisestablishmentarianism electroencephalographically
    Donaudampfschifffahrtsgesellschaft Geschwindigkeitsbegrenzungen anticonstitutionnellement hydrochlorofluorocarbons
    AbstractSingletonProxyFactoryBean src/main/java/org/apache/spark/sql state-of-the-art-technology MAX_NUMBER_OF_CONNECTIONS
    10000000000000000000000 00000000000000001234 20240101123045000000 20260131235959123456 12345678901234567890 --------------------
""".split()


def _found(spark, texts: list[str]) -> list[str]:
    found = secret_scan.find_secrets(spark.createDataFrame([(t,) for t in texts], "text string"))
    return [r.text for r in found.where(F.size("secrets") > 0).collect()]


@pytest.mark.parametrize("name", CLASSES)
def test_random_strings_are_found(spark, name):
    # The strings are made up for the test and open nothing.
    rng = random.Random(12)
    texts = ["".join(rng.choices(CLASSES[name], k=length)) for length in (20, 40) for _ in range(200)]
    assert len(_found(spark, texts)) >= 0.95 * len(texts)


def test_ordinary_long_words_and_numbers_are_not(spark):
    assert _found(spark, ORDINARY) == []


def test_entropy_against_every_window(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(rng.choice(list(CLASSES.values())) + "+/_-", k=rng.randrange(20, 90))) for _ in range(80)] + ["a" * 20, "ab" * 40]
    entropy = lambda part: -sum(n / 20 * log2(n / 20) for n in Counter(part).values())
    expected = {t: max(entropy(t[k : k + 20]) for k in range(len(t) - 19)) for t in texts}
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", F.transform(F.array("text"), lambda t: secret_scan.highest_entropy(t))[0].alias("bits"))
    assert {r.text: r.bits for r in found.collect()} == pytest.approx(expected, abs=1e-9)


def test_very_long_strings(spark):
    """As of an image in a text: the time must not grow with the square of the length."""
    long = "".join(random.Random(4).choices(CLASSES["mixed"], k=1_000_000))
    assert len(_found(spark, [f"data {long}"])) == 1
