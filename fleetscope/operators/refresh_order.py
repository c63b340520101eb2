"""The order in which a database's objects can be refreshed or deployed again.

Objects that use each other in a circle stand together; every other object comes after all
that it uses. A task orders one database, whose size is that of its schema.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

C = ["server_id", "database_name"]
ORDERED = ("server_id string, database_name string, object_id long, schema_name string, object_name string, "
           "type_desc string, level int, cycle_id long")


def circles(uses: dict[int, list[int]]) -> list[list[int]]:
    """Groups of objects that reach each other; a group comes after all that it uses.

    ``uses`` has an entry for each object. A depth-first search keeps the objects whose
    group is still open; a group is complete when the search leaves the object of it that
    it met first."""
    met: dict[int, int] = {}  # in which order objects were met
    earliest: dict[int, int] = {}  # the earliest open object that each one reaches
    waiting, is_open, groups = [], set(), []
    for root in uses:
        if root in met:
            continue
        path = [(root, iter(uses[root]))]
        while path:
            one, others = path[-1]
            if one not in met:
                met[one] = earliest[one] = len(met)
                waiting.append(one)
                is_open.add(one)
            new = next((other for other in others if other not in met or other in is_open), None)
            if new is None:
                path.pop()
                if path:
                    user = path[-1][0]
                    earliest[user] = min(earliest[user], earliest[one])
                if earliest[one] == met[one]:
                    groups.append([])
                    while one in is_open:
                        groups[-1].append(waiting.pop())
                        is_open.remove(groups[-1][-1])
            elif new in met:
                earliest[one] = min(earliest[one], met[new])
            else:
                path.append((new, iter(uses[new])))
    return groups


def _ordered(objects: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    uses: dict[int, list[int]] = {int(one): [] for one in objects["object_id"]}
    for one, other in zip(links["user_id"], links["used_id"], strict=True):
        uses[int(one)].append(int(other))
    level, cycle = {}, {}
    for group in circles(uses):
        inside = set(group)
        below = [level[other] for one in group for other in uses[one] if other not in inside]
        for one in group:
            level[one] = max(below, default=-1) + 1
            cycle[one] = min(group) if len(group) > 1 else None
    return objects.assign(level=objects["object_id"].map(level), cycle_id=pd.array([cycle[int(one)] for one in objects["object_id"]], "Int64"))


def object_refresh_order(objects: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Every object with its level: 0 if it uses nothing outside its circle, else one above
    the highest level that it uses. ``cycle_id`` is the smallest id of an object's circle.

    References count if they name a whole object with its schema, exactly as cataloged."""
    named = objects.select(*C, F.col("schema_name").alias("referenced_schema_name"), F.col("object_name").alias("referenced_entity_name"), F.col("object_id").alias("used_id"))
    whole = dependencies.where("referenced_minor_id = 0").select(*C, F.col("referencing_id").alias("user_id"), "referenced_schema_name", "referenced_entity_name").distinct()
    users = objects.select(*C, F.col("object_id").alias("user_id"))
    links = whole.join(named, [*C, "referenced_schema_name", "referenced_entity_name"]).join(users, [*C, "user_id"], "left_semi").select(*C, "user_id", "used_id").distinct()
    cataloged = objects.select(*C, "object_id", "schema_name", "object_name", "type_desc")
    return cataloged.groupBy(*C).cogroup(links.groupBy(*C)).applyInPandas(_ordered, ORDERED)
