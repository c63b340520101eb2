"""Statistics plans of given routines."""

from __future__ import annotations

from collections import defaultdict

from fleetscope.plans import catalog_jobs

NAMES = ["server_id", "database_name", "schema_name", "object_name"]


def test_plan_of_one_routine_is_its_part_of_the_whole(spark, sf0001):
    whole = catalog_jobs.routine_statistics_plan(spark, sf0001).collect()
    some = whole[0]
    given = spark.createDataFrame([(some.server_id, some.database_name, some.root_schema, some.root_name)] * 2
                                  + [(some.server_id, some.database_name, "dbo", "no such routine")], NAMES)
    got = catalog_jobs.routine_statistics_plan(spark, sf0001, given).collect()
    key = lambda r: (r.server_id, r.database_name, r.root_id, r.work_id)
    assert sorted(got, key=key) == sorted((r for r in whole if key(r)[:3] == key(some)[:3]), key=key)
    assert [r.object_name for r in catalog_jobs.unknown_routines(spark, sf0001, given).collect()] == ["no such routine"]


def test_plan_covers_what_the_routine_reaches(spark, sf0001):
    columns = ["server_id", "database_name", "root_id", "schema_name", "object_name", "stat_name"]
    plan = catalog_jobs.routine_statistics_plan(spark, sf0001).select(*columns, "work_id").collect()
    reached = {tuple(r) for r in catalog_jobs.statistics_targets(spark, sf0001).select(columns).collect()}
    assert plan and {tuple(r)[:6] for r in plan} <= reached
    numbers = defaultdict(list)
    for row in plan:
        numbers[tuple(row)[:3]].append(row.work_id)
    assert all(sorted(found) == list(range(1, len(found) + 1)) for found in numbers.values())
