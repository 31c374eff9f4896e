import gzip
import os
import re

import pytest
from dealcraft.plans import blends as bl
from tests.oracle import assert_matches

CASES = [
    (bl.prediction_file_load, bl.PREDICTION_LOAD_SQL),
    (bl.blend_mean, bl.BLEND_MEAN_SQL),
    (bl.blend_geometric, bl.BLEND_GEOMETRIC_SQL),
    (bl.blend_weighted, bl.BLEND_WEIGHTED_SQL),
    (bl.blend_weighted_geometric, bl.BLEND_WEIGHTED_GEOMETRIC_SQL),
    (bl.model_diversity, bl.MODEL_DIVERSITY_SQL),
    (bl.final_blend, bl.FINAL_BLEND_SQL),
    (bl.submission_write, bl.SUBMISSION_SQL),
    (bl.prediction_file_audit, bl.PREDICTION_FILE_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_blend_matches_sql(spark, sf_small, job, sql):
    assert_matches(job(spark, sf_small), sql, sf_small, digits=7)
