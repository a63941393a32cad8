"""Row-level access: who may read or change which rows.

A *principals* table ``(uid, email, role)`` lets one call answer for one user
or audit all of them. Role is 'authenticated', 'anon' or 'service_role'; the
service role sees and changes everything, anonymous callers nothing. Admins
are accounts whose ``is_admin`` is exactly true.

Visibility is computed by counting, never by pairing principals with rows:
per-owner counts come from one aggregate of the table, "sees everything" is
the table's total (a scalar subquery), and the only per-row pairing
(team-member rows) comes from equi-joins whose output is bounded by a small
multiple of the member table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.joins import bounded_broadcast, null_apart
from quire.functions.webhooks import nonempty

TABLES = ("accounts", "builds", "templates", "teams", "team_members", "usage_logs")


def principal_name(uid: Column, role: Column) -> Column:
    """The principal's label: its user id, or 'anon' / 'service'."""
    return (F.when(role == "service_role", F.lit("service"))
            .when(role == "anon", F.lit("anon"))
            .otherwise(uid))


def admin_ids(accounts: DataFrame) -> DataFrame:
    """User ids of admins; broadcast when their number is checked to be small."""
    return bounded_broadcast(
        accounts.where(F.col("is_admin") == F.lit(True)).select(F.col("user_id").alias("uid")).distinct())


def _total(df: DataFrame) -> Column:
    return df.agg(F.count(F.lit(1))).scalar()


def _per_principal(principals: DataFrame, own: DataFrame, everything: Column, admins_see_all: bool,
                   admins: DataFrame | None) -> DataFrame:
    """visible_rows per principal from per-uid counts ``own(uid, n)`` and the table total."""
    p = principals.join(own, "uid", "left")
    is_admin = F.lit(False)
    if admins_see_all and admins is not None:
        p = p.join(admins.withColumn("_admin", F.lit(True)), "uid", "left")
        is_admin = F.coalesce(F.col("_admin"), F.lit(False))
    role = F.col("role")
    visible = (F.when(role == "service_role", everything)
               .when(role == "anon", F.lit(0))
               .when(role == "authenticated", F.when(is_admin, everything).otherwise(F.coalesce(F.col("n"), F.lit(0))))
               .otherwise(F.lit(0)))
    return p.select(principal_name(F.col("uid"), role).alias("principal"), visible.cast("long").alias("visible_rows"))


def _own_counts(df: DataFrame, owner: str) -> DataFrame:
    return df.where(F.col(owner).isNotNull()).groupBy(F.col(owner).alias("uid")).agg(F.count(F.lit(1)).alias("n"))


def visible_accounts(accounts: DataFrame, principals: DataFrame) -> DataFrame:
    """Account rows each principal may read: its own; all for admins and the service role."""
    return _per_principal(principals, _own_counts(accounts, "user_id"), _total(accounts), True, admin_ids(accounts))


def visible_builds(builds: DataFrame, accounts: DataFrame, principals: DataFrame) -> DataFrame:
    """Builds each principal may read: its own; all for admins. Teammates get nothing."""
    return _per_principal(principals, _own_counts(builds, "user_id"), _total(builds), True, admin_ids(accounts))


def _shared_template(templates: DataFrame) -> Column:
    return (F.col("is_system") == F.lit(True)) | (F.col("is_public") == F.lit(True))


def visible_templates(templates: DataFrame, accounts: DataFrame, principals: DataFrame) -> DataFrame:
    """Templates each principal may read: own, system or public (once each); all for admins."""
    shared = F.coalesce(_shared_template(templates), F.lit(False))
    n_shared = templates.agg(F.count_if(shared)).scalar()
    own_private = _own_counts(templates.where(~shared), "user_id")
    own = (principals.where(F.col("uid").isNotNull()).select("uid").distinct()
           .join(own_private, "uid", "left")
           .select("uid", (F.coalesce(F.col("n"), F.lit(0)) + n_shared).alias("n")))
    return _per_principal(principals, own, _total(templates), True, admin_ids(accounts))


def visible_teams(teams: DataFrame, principals: DataFrame) -> DataFrame:
    """Teams each principal may read: every team for any signed-in user."""
    everything = _total(teams)
    own = principals.where(F.col("uid").isNotNull()).select("uid").distinct().withColumn("n", everything)
    return _per_principal(principals, own, everything, False, None)


def _member_counts(principals: DataFrame, members: DataFrame, teams: DataFrame) -> DataFrame:
    """Member rows each signed-in principal reaches as team owner, as member or by e-mail: ``uid, n``.

    A row counts once under each user id it names, once under its e-mail and once under each
    pair of both. What a principal reaches is the count of its id plus that of its
    e-mail less that of the pair, so one aggregate of the members serves every principal.
    """
    email, none = F.col("email"), F.lit(None).cast("string")

    def key(uid: Column, address: Column) -> Column:
        return F.struct(uid.alias("uid"), address.alias("email"))

    def with_email(value: Column) -> Column:
        return F.when(email.isNotNull(), value)

    ids = F.array_distinct(F.array_compact(F.array("owner_id", "user_id")))
    keys = F.concat(F.transform(ids, lambda uid: key(uid, none)), F.transform(ids, lambda uid: with_email(key(uid, email))),
                    F.array(with_email(key(none, email))))
    counts = (members.join(teams.select(F.col("id").alias("team_id"), "owner_id"), "team_id", "left")
              .select(F.explode(F.array_compact(keys)).alias("key")).groupBy("key").agg(F.count("*").alias("n")))
    uid = F.col("uid")
    terms = F.array(F.struct(key(uid, none).alias("key"), F.lit(1).alias("sign")),
                    with_email(F.struct(key(none, email).alias("key"), F.lit(1).alias("sign"))),
                    with_email(F.struct(key(uid, email).alias("key"), F.lit(-1).alias("sign"))))
    return (principals.where((F.col("role") == "authenticated") & uid.isNotNull()).select("uid", "email").distinct()
            .select("uid", "email", F.explode(F.array_compact(terms)).alias("term")).select("uid", "email", "term.*")
            .join(counts, "key").groupBy("uid", "email").agg(F.sum(F.col("sign") * F.col("n")).alias("n")).select("uid", "n"))


def visible_members(members: DataFrame, teams: DataFrame, principals: DataFrame) -> DataFrame:
    """Member rows each principal may read: rows of teams it owns, or naming its id or e-mail."""
    own = _member_counts(principals, members, teams).groupBy("uid").agg(F.max("n").alias("n"))
    return _per_principal(principals, own, _total(members), False, None)


def visible_usage(usage: DataFrame, principals: DataFrame) -> DataFrame:
    """Usage rows each principal may read: only its own (as stored), even for admins."""
    return _per_principal(principals, _own_counts(usage, "user_id"), _total(usage), False, None)


def account_principals(accounts: DataFrame) -> DataFrame:
    """Every account holder as a signed-in principal."""
    return accounts.select(F.col("user_id").alias("uid"), "email", F.lit("authenticated").alias("role"))


def access_audit(accounts: DataFrame, builds: DataFrame, templates: DataFrame, teams: DataFrame,
                 members: DataFrame, usage: DataFrame) -> DataFrame:
    """Per table and admin flag: principals, total and largest number of rows they reach."""
    principals = account_principals(accounts)
    flags = accounts.select(F.col("user_id").alias("principal"),
                            F.coalesce(F.col("is_admin") == F.lit(True), F.lit(False)).alias("is_admin"))
    reach = {
        "accounts": visible_accounts(accounts, principals),
        "builds": visible_builds(builds, accounts, principals),
        "templates": visible_templates(templates, accounts, principals),
        "teams": visible_teams(teams, principals),
        "team_members": visible_members(members, teams, principals),
        "usage_logs": visible_usage(usage, principals),
    }
    parts = [df.withColumn("table_name", F.lit(name)) for name, df in reach.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return (union.join(flags, "principal")
            .groupBy("table_name", "is_admin")
            .agg(F.count(F.lit(1)).alias("principals"), F.sum("visible_rows").cast("long").alias("total_visible"),
                 F.max("visible_rows").cast("long").alias("max_visible")))


def authorize_writes(requests: DataFrame, accounts: DataFrame, builds: DataFrame, templates: DataFrame,
                     teams: DataFrame, members: DataFrame, free_only: bool = False) -> DataFrame:
    """Allow or deny each write request by the row-level write policies: ``seq, table_name, op, allowed``.

    ``requests`` name the caller, the row to update or delete, and the owner, team and
    system flag that an inserted or updated row would have. An update must pass for both
    the row as it is and as it would be. Policies: accounts insert own row (with
    ``free_only`` only if ``new_tier`` is 'free'), change by the service role only; builds
    owner or admin; templates owner of a non-system template or admin; teams owner; team
    members the team's owner; usage insert own row, change by the service role only. The
    service role may do anything, anonymous callers nothing, and nobody else may change a
    row that does not exist.
    """
    owners = teams.groupBy(F.col("id").alias("team_id")).agg(F.min("owner_id").alias("team_owner"))

    def rows(df: DataFrame, table: str, owner: str, is_system: Column = F.lit(None).cast("boolean")) -> DataFrame:
        # Only rows that requests name go on, so a few requests do not move a large table.
        named = requests.where(F.col("table_name") == table).select(F.col("row_id").alias("id")).distinct()
        return df.join(named, "id", "left_semi").select(
            F.lit(table).alias("_table"), F.col("id").alias("_id"), F.struct(F.col(owner).alias("owner"), is_system.alias("is_system")).alias("_row"))

    current = (rows(builds, "builds", "user_id").union(rows(templates, "templates", "user_id", F.col("is_system")))
               .union(rows(teams, "teams", "owner_id")).union(rows(members.join(owners, "team_id"), "team_members", "team_owner"))
               .groupBy("_table", "_id").agg(F.min("_row").alias("_old")))
    seq = F.col("seq")
    r = (requests.join(admin_ids(accounts).withColumn("_admin", F.lit(True)), null_apart(F.col("caller_id"), seq) == F.col("uid"), "left")
         .join(current, (F.col("table_name") == F.col("_table")) & (null_apart(F.col("row_id"), seq) == F.col("_id")), "left")
         .join(owners, null_apart(F.col("new_team_id"), seq) == F.col("team_id"), "left"))
    table, op, caller = F.col("table_name"), F.col("op"), F.col("caller_id")
    admin = F.coalesce("_admin", F.lit(False))

    def passes(owner: Column, is_system: Column) -> Column:
        own = owner == caller
        return F.coalesce(F.when(table == "builds", own | admin)
                          .when(table == "templates", (own & ~is_system) | admin)
                          .when(table.isin("teams", "team_members"), own), F.lit(False))

    new_owner = F.when(table == "team_members", F.col("team_owner")).otherwise(F.col("new_owner_id"))
    new = passes(new_owner, F.col("new_is_system"))
    old = F.col("_old").isNotNull() & passes(F.col("_old.owner"), F.col("_old.is_system"))
    free = (table != "accounts") | (F.col("new_tier") == "free") if free_only else F.lit(True)
    checked = (F.when(table.isin("accounts", "usage_logs"), (op == "insert") & (new_owner == caller) & free)
               .when(op == "insert", new).when(op == "update", old & new).when(op == "delete", old))
    allowed = (F.when(F.col("role") == "service_role", F.lit(True))
               .when((F.col("role") == "authenticated") & nonempty(caller), checked))
    return r.select("seq", "table_name", "op", F.coalesce(allowed, F.lit(False)).alias("allowed"))
