"""Shape of the physical plans: no Python in the loop, static tables never re-shuffled,
and a plan that grows linearly with the number of rounds."""

from linkrank.operators.graph import link_counts
from linkrank.operators.rank import initial_from_counts, iterate, one_round
from linkrank.session import fixed_plans, stash
from tests.conftest import lines_df

LINES = ["<title>A</title>[[B]] [[C]]", "<title>B</title>[[C]] [[X]]", "<title>C</title>[[A]]",
         "<title>D</title>[[A]] [[D]]", "[[A]]"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_round_plan(spark):
    graph, state = initial_from_counts(spark, link_counts(lines_df(spark, LINES)))
    state, _ = stash(state, "plan-test-state")
    with fixed_plans(spark, graph.partitions):
        plan = _plan(one_round(graph, state, (0.85,)))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEval" not in plan
    # two exchanges per round: the rank vector and the partial sums
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" not in plan


def test_plan_grows_linearly(spark):
    graph, state = initial_from_counts(spark, link_counts(lines_df(spark, LINES)))
    sizes = []
    for rounds in (1, 2, 4):
        df = iterate(graph, state, (0.85,), rounds, checkpoint_every=0)
        sizes.append(len(df._jdf.queryExecution().optimizedPlan().toString().splitlines()))
    per_round = sizes[1] - sizes[0]
    assert sizes[2] - sizes[1] == 2 * per_round


def test_static_tables_keep_partitioning(spark):
    graph, _ = initial_from_counts(spark, link_counts(lines_df(spark, LINES)))
    def partitioning(df):
        return df._jdf.queryExecution().executedPlan().outputPartitioning().toString()

    assert partitioning(graph.edges).startswith("hashpartitioning(src")
    assert partitioning(graph.vertices).startswith("hashpartitioning(page")
