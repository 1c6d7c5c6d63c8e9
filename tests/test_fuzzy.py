from random import Random

import pytest
from pyspark.sql import functions as F

from areascope.operators import fuzzy
from areascope.operators.ranking import top_per_group
from tests.support import assert_tables_equal

LETTERS = "abcÄ 🍜"


def add_typos(rng: Random, name: str) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(name))
        name = (
            name[:pos]
            + rng.choice(["", rng.choice(LETTERS)])
            + name[pos + rng.randint(0, 1) :]
        )
    return name


@pytest.mark.parametrize("max_sharing", [fuzzy.MAX_SHARING, 1])
def test_signature_blocking_matches_brute_force(spark, monkeypatch, max_sharing):
    monkeypatch.setattr(fuzzy, "MAX_SHARING", max_sharing)
    rng = Random(4)
    candidate_names = {
        "".join(rng.choices(LETTERS, k=length))
        for length in [*range(26), 400]
        for _ in range(3)
    }
    candidate_names |= {
        f"{prefix}{rng.randrange(10**5):05d}"
        for prefix in ("District ", "Long " * 9)
        for _ in range(40)
    }
    query_names = {
        add_typos(rng, name) for name in sorted(candidate_names) for _ in range(8)
    }
    candidates_df = spark.createDataFrame(
        [(1, name) for name in candidate_names], "city int, name string"
    )
    names_df = spark.createDataFrame(
        [(1, name) for name in query_names] + [(2, "abc")], "city int, name string"
    )

    all_pairs_df = names_df.join(candidates_df.toDF("city", "suggestion"), "city")
    edit_distance = F.levenshtein(
        F.lower(F.trim("name")), F.lower(F.trim("suggestion"))
    )
    matches_df = all_pairs_df.withColumn("edits", edit_distance).filter("edits <= 2")
    expected = names_df.join(
        top_per_group(matches_df, ["city", "name"], ["edits", "suggestion"]),
        ["city", "name"],
        "left",
    )
    assert_tables_equal(
        fuzzy.match_closest_names(names_df, candidates_df, "name", ["city"]), expected
    )
