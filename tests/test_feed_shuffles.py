"""How often the play feed is shuffled, and how its tables are stored."""
from gridiron.sources import feed
from gridiron.sources.tables import read_plays


def test_versions_are_shuffled_once(spark, sf0001):
    latest = feed.latest_per_play(read_plays(spark, sf0001))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    # Scan tasks drop repeats before the shuffle.
    assert plan.count("WindowGroupLimit") == 2


def test_large_scan_tasks_sort_only_crowded_plays(spark, sf0001):
    plays = read_plays(spark, sf0001)
    one = plays.limit(1).crossJoin(spark.range(2000)).drop("id")
    rows = plays.unionByName(one)

    def sorts_before_shuffle(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return plan[plan.rindex("Exchange hashpartitioning"):].count("Sort [")

    alone = feed.latest_per_play(plays, sorted_in_scan=100)
    crowded = feed.latest_per_play(rows, sorted_in_scan=100, crowd=1000)
    assert sorts_before_shuffle(alone) == 0
    assert sorts_before_shuffle(crowded) > 0
    assert alone.exceptAll(feed.latest_per_play(plays)).isEmpty()
    assert crowded.count() == alone.count() and crowded.exceptAll(alone).isEmpty()
