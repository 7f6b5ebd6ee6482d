import pytest

from slaterank.operators.splitting import Split, exclude_displays, keep_displays
from slaterank.plans import evaluation
from tests.builders import make_df
from tests.compare import assert_same_rows, get_executed_plan


@pytest.fixture(scope="module")
def displays(spark):
    return spark.range(20_000).withColumnRenamed("id", "display_id")


def ids(df):
    return {row.display_id for row in df.collect()}


def test_split_divides_sample_in_requested_proportions(displays):
    split = Split(fraction=0.3, holdout=0.1)
    train = ids(split.train(displays))
    validation = ids(split.validation(displays))
    assert not train & validation
    assert train | validation == ids(split.sample(displays))
    assert len(train | validation) == pytest.approx(6000, rel=0.05)
    assert len(validation) == pytest.approx(600, rel=0.15)


def test_split_assignment_depends_only_on_id_and_seed(displays):
    validation = ids(Split().validation(displays))
    subset = displays.filter("display_id < 5000").repartition(7)
    assert ids(Split().validation(subset)) == {
        display for display in validation if display < 5000
    }
    assert ids(Split(fraction=0.1).validation(displays)) < validation
    assert ids(Split(seed=1).validation(displays)) != validation


def test_split_does_not_shuffle(displays):
    assert "Exchange" not in get_executed_plan(Split(fraction=0.5).label(displays))


def test_boundary_fractions_produce_empty_sets(displays):
    assert Split(fraction=0).sample(displays).isEmpty()
    assert Split(holdout=0).validation(displays).isEmpty()
    assert Split(holdout=1).train(displays).isEmpty()


def test_display_filters_handle_null_and_duplicate_ids(spark):
    df = make_df(spark, "display_id bigint", [(1,), (1,), (2,), (None,)])
    filter_ids = make_df(spark, "display_id bigint", [(1,), (1,), (None,)])
    assert_same_rows(keep_displays(df, filter_ids).collect(), [(1,), (1,)])
    assert_same_rows(exclude_displays(df, filter_ids).collect(), [(2,), (None,)])


@pytest.mark.parametrize(
    "job, name, value",
    [
        (evaluation.evaluate_ctr, "fraction", 1.5),
        (evaluation.evaluate_ctr, "fraction", float("nan")),
        (evaluation.evaluate_ctr, "holdout", -0.1),
        (evaluation.evaluate_ctr, "reg", -1),
        (evaluation.evaluate_ctr, "k", 0),
        (evaluation.evaluate_neighbours, "fraction", -0.1),
        (evaluation.evaluate_neighbours, "reg", -1),
        (evaluation.evaluate_neighbours, "n", 0),
        (evaluation.evaluate_als, "fraction", 2),
    ],
)
def test_rejects_out_of_range_arguments(spark, small, job, name, value):
    with pytest.raises(ValueError, match=f"^{name} must"):
        job(spark, small, **{name: value})
