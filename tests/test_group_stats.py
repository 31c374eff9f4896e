import random
import statistics

import pytest

from dealcraft.operators.grouping import exact_median
from dealcraft.plans import group_stats as gs
from tests.oracle import assert_matches

CASES = [
    (gs.group_count_attach, gs.GROUP_COUNT_SQL),
    (gs.group_distinct_count, gs.GROUP_DISTINCT_USERS_SQL),
    (gs.group_mean_attach, gs.GROUP_MEAN_PRICE_SQL),
    (gs.group_variance_attach, gs.GROUP_VARIANCE_PRICE_SQL),
    (gs.group_median_attach, gs.GROUP_MEDIAN_PRICE_SQL),
    (gs.group_mode_value, gs.GROUP_TOP_IMAGE_SQL),
    (gs.multi_target_group_stats, gs.MULTI_TARGET_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_group_stats_match_sql(spark, sf_small, job, sql):
    assert_matches(job(spark, sf_small), sql, sf_small)


def test_median_of_hot_odd_and_null_groups(spark):
    rng = random.Random(4)
    groups = {"hot": [rng.choice([-1, 1]) * 10 ** rng.uniform(-5, 8) for _ in range(700)], "ties": [2.5] * 9 + [7.0] * 9,
              "zero": [0.0, -0.0, -3.0, 4.0], "one": [1e300], "tiny": [5e-324, float("inf")], None: [1.0, 2.0, None, 4.0],
              "empty": [None]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    got = {r.g: r["median"] for r in exact_median(df, ["g"], "v").collect()}
    assert got == {g: statistics.median(v for v in values if v is not None) for g, values in groups.items() if g != "empty"}
