"""Operators that shuffle return the same rows when Spark recomputes lost shuffle output."""

import pytest

import corpus_pipeline
from molspark.llm import plans
from tests.support import assert_same_rows, losing_shuffle_output, to_tuples


@pytest.mark.parametrize(
    "plan", [corpus_pipeline.run, plans.substring_removals, plans.secret_findings]
)
def test_results_unchanged_after_shuffle_output_loss(spark, medium, plan):
    expected = to_tuples(plan(spark, medium.folder))
    with losing_shuffle_output(spark):
        recovered = to_tuples(plan(spark, medium.folder))
    assert_same_rows(recovered, expected)
