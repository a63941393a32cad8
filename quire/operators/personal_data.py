"""All stored rows about each user, for access requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.json_text import whole_json

#: Columns that name the user a row is about: by user id, by e-mail, or by payment customer.
BY_ID = {"auth_users": "id", "accounts": "user_id", "builds": "user_id", "templates": "user_id", "teams": "owner_id", "usage_logs": "user_id",
         "checkout_requests": "user_id", "invite_requests": "caller_id", "write_requests": "caller_id"}
BY_EMAIL = ("team_members", "invite_requests")
BY_CUSTOMER = ("subscriptions", "billing_events")
TABLES = tuple(dict.fromkeys((*BY_ID, *BY_EMAIL, *BY_CUSTOMER)))


def _customers(name: str) -> Column:
    """Payment customers that a row names."""
    if name == "subscriptions":
        return F.array("customer")
    named = F.from_json("body", "data struct<object: struct<id: string, customer: string>>")["data"]["object"]
    return F.when(whole_json(F.col("body")).isNotNull(), F.array_distinct(F.array(named["id"], named["customer"])))


def rows_about_users(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(user_id, table_name, row_key, record) for each identity and stored row about it.

    ``row_key`` is the row's first column, ``record`` the whole row as JSON. A row that names a user in several ways, or
    is stored repeatedly, counts once for each user; users who share an e-mail or payment customer each get it. Rows of a user lie
    together, and a user with very many is split among tasks.
    """
    def rows(names, keys) -> DataFrame:
        out = None
        for name in names:
            table = tables[name]
            part = table.select(F.explode(keys(name)).alias("key"), F.lit(name).alias("table_name"), F.col(table.columns[0]).cast("string").alias("row_key"),
                                F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"}).alias("record"))
            out = part if out is None else out.unionByName(part)
        return out.where("key <> ''")

    users = tables["auth_users"]
    holders = (tables["accounts"].where("stripe_customer_id <> ''").select("user_id", F.col("stripe_customer_id").alias("key"))
               .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi"))
    found = (rows(BY_ID, lambda name: F.array(BY_ID[name])).join(users.select(F.col("id").alias("key")), "key", "left_semi").withColumnRenamed("key", "user_id")
             .unionByName(rows(BY_EMAIL, lambda name: F.array("email")).join(users.select(F.col("id").alias("user_id"), F.col("email").alias("key")), "key").drop("key"))
             .unionByName(rows(BY_CUSTOMER, _customers).join(holders, "key").drop("key")))
    place = ["user_id", "table_name", "row_key"]
    return found.repartitionByRange(*place).dropDuplicates(place).sortWithinPartitions(*place)
