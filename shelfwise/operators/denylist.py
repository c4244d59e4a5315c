"""Filter by the denylist, apply edits to it and reconstruct its history.

A denylist is any table with a ``product_id`` column; nulls and duplicates are ignored. Ids must
match exactly. The list grows with the catalog, so no join here forces a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.json_records import parse_json_objects, to_json_object
from shelfwise.operators.ordered import (
    Ordering,
    find_runs_where,
    with_preceding_max,
    with_preceding_sum,
)
from shelfwise.operators.ranking import last_per_key
from shelfwise.operators.skew import skewed_join
from shelfwise.operators.time_joins import join_asof_backward
from shelfwise.schemas import DENYLIST_FILE, MESSAGE_ORDER
from shelfwise.sources.scratch import materialize

BAN = "ban"
UNBAN = "unban"
EDIT_ORDER = ("edited_at", "edit_id")


def banned_ids(denylist: DataFrame) -> DataFrame:
    """Return the distinct non-null banned ids."""
    return denylist.select("product_id").dropna().distinct()


def allowed(products: DataFrame, denylist: DataFrame) -> DataFrame:
    """The rows whose id is not banned. Rows without an id pass."""
    return skewed_join(products, denylist, "product_id", "left_anti").select(
        *products.columns
    )


def rejected(products: DataFrame, denylist: DataFrame) -> DataFrame:
    """Return the rows whose id is banned."""
    return skewed_join(products, denylist, "product_id", "left_semi").select(
        *products.columns
    )


def with_ban_flag(products: DataFrame, denylist: DataFrame) -> DataFrame:
    """Add a non-null boolean ``banned`` column."""
    flags = banned_ids(denylist).withColumn("banned", F.lit(True))
    flagged = skewed_join(products, flags, "product_id", "left")
    return flagged.select(
        *products.columns, F.col("banned").isNotNull().alias("banned")
    )


def with_ban_flag_at_message_time(
    messages: DataFrame, denylist: DataFrame, edits: DataFrame
) -> DataFrame:
    """Add ``banned`` as of each decoded message's ``msg_time``, and the ``edit_id`` that set it."""
    with_edit = join_asof_backward(
        messages,
        _edits_to_commands(edits),
        key="product_id",
        time="msg_time",
        order=EDIT_ORDER,
        name="edit",
    )
    return with_ban_flag(with_edit, denylist).select(
        *messages.columns,
        F.coalesce("edit.bans", "banned").alias("banned"),
        "edit.edit_id",
    )


def rejection_summary(versions: DataFrame, denylist: DataFrame) -> DataFrame:
    """Summarize rejected messages per product: counts, first and last seen, and latest details."""
    # Materialize first: Spark won't split a skewed join if an aggregation reuses its partitioning.
    by_name = last_per_key(
        materialize(rejected(versions, denylist)),
        ["product_id", "name"],
        MESSAGE_ORDER,
        messages=F.count("*"),
        first_time=F.min("msg_time"),
    )
    by_product = last_per_key(
        by_name,
        ["product_id"],
        MESSAGE_ORDER,
        rejected=F.sum("messages"),
        first_seen=F.min("first_time"),
        last_seen=F.max("msg_time"),
        distinct_names=F.count("name"),
    )
    return by_product.select(
        "product_id",
        "rejected",
        "first_seen",
        "last_seen",
        "name",
        "store_id",
        "distinct_names",
    )


def ban(denylist: DataFrame, ids: DataFrame) -> DataFrame:
    """Label each listed or requested id as ``added``, ``already_banned`` or ``kept``."""
    return _batch_outcome(
        denylist, ids, if_listed="already_banned", if_unlisted="added"
    )


def unban(denylist: DataFrame, ids: DataFrame) -> DataFrame:
    """Label each listed or requested id as ``removed``, ``not_found`` or ``kept``."""
    return _batch_outcome(denylist, ids, if_listed="removed", if_unlisted="not_found")


def with_ban_times(denylist: DataFrame) -> DataFrame:
    """Return one row per banned id with its earliest ``banned_since``, or null if not recorded."""
    has_ban_times = "banned_since" in denylist.columns
    banned_since = (
        F.min("banned_since") if has_ban_times else F.lit(None).cast("timestamp")
    )
    valid_entries = denylist.dropna(subset="product_id")
    return valid_entries.groupBy("product_id").agg(banned_since.alias("banned_since"))


def apply_edits(denylist: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the denylist after all edits, with the start time of each id's current ban."""
    events = _build_command_history(denylist, edits)
    sort_key = F.struct(*EDIT_ORDER)
    last_unbans = (
        events.filter("not bans")
        .groupBy("product_id")
        .agg(F.max(sort_key).alias("lifted"))
    )
    bans = skewed_join(events.filter("bans"), last_unbans, "product_id", "left")
    active_bans = materialize(
        bans.filter(F.col("lifted").isNull() | (sort_key > F.col("lifted")))
    )
    banned_since = F.min_by("banned_since", sort_key)
    return active_bans.groupBy("product_id").agg(banned_since.alias("banned_since"))


def edit_outcomes(denylist: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each edit's outcome and the denylist size immediately after it."""
    is_ban = _is_ban()
    command = F.when(is_ban.isNotNull(), F.struct(*EDIT_ORDER, is_ban.alias("bans")))
    ordering = Ordering(["product_id"], EDIT_ORDER)
    with_previous = with_ban_flag(
        with_preceding_max(edits, ordering, command, "previous"), denylist
    )

    was_listed = F.coalesce("previous.bans", "banned")
    outcome = (
        F.when(is_ban, F.when(was_listed, "already_banned").otherwise("added"))
        .when(~is_ban, F.when(was_listed, "removed").otherwise("not_found"))
        .otherwise("ignored")
    )
    size_delta = F.zeroifnull(is_ban.cast("int") - was_listed.cast("int"))
    outcomes = materialize(
        with_previous.select(
            *EDIT_ORDER,
            "product_id",
            outcome.alias("outcome"),
            size_delta.alias("growth"),
        )
    )
    running_totals = with_preceding_sum(
        outcomes, Ordering([], EDIT_ORDER), F.col("growth"), "grown"
    )
    initial_size = banned_ids(denylist).select(F.count("*")).scalar()
    list_size = initial_size + F.col("grown") + F.col("growth")
    return running_totals.select(
        "edit_id", "product_id", "outcome", list_size.alias("list_size")
    )


def ban_periods(denylist: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each id's ban periods. A null bound means banned from the start or still banned."""
    ordering = Ordering(["product_id"], EDIT_ORDER)
    return find_runs_where(
        _build_command_history(denylist, edits), ordering, F.col("bans")
    ).select(
        "product_id",
        F.col("spell_no").cast("int").alias("period_no"),
        F.col("first.banned_since").alias("banned_from"),
        F.col("following.edited_at").alias("banned_until"),
    )


def views_during_bans(periods: DataFrame, views: DataFrame) -> DataFrame:
    """Add view and distinct viewer counts to each period from ``ban_periods``."""
    periods = materialize(periods)
    timestamped_views = views.dropna(subset="event_time").select(
        "product_id", "event_time", "user_id"
    )
    with_period = join_asof_backward(
        materialize(rejected(timestamped_views, periods)),
        periods,
        key="product_id",
        time="event_time",
        order=["banned_from", "period_no"],
        name="period",
    )
    banned_until = F.col("period.banned_until")
    totals = (
        with_period.filter(banned_until.isNull() | (F.col("event_time") < banned_until))
        .groupBy("product_id", F.col("period.period_no").alias("period_no"))
        .agg(F.count("*").alias("views"), F.count_distinct("user_id").alias("viewers"))
    )
    return periods.join(totals, ["product_id", "period_no"], "left").fillna(
        0, ["views", "viewers"]
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse and validate each ``file_text``, adding its ``status`` and distinct ``banned_ids``.

    The status is ``missing`` (null text), ``malformed``, ``no_list`` (no id array) or ``ok``.
    """
    text = F.col("file_text")
    status = (
        F.when(text.isNull(), "missing")
        .when(~F.col("well_formed"), "malformed")
        .when(F.col("banned_ids").isNull(), "no_list")
        .otherwise("ok")
    )
    return parse_json_objects(files, text, DENYLIST_FILE).select(
        *files.columns,
        status.alias("status"),
        F.array_distinct(F.array_compact("banned_ids")).alias("banned_ids"),
    )


def edit_files(files: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits to each ``file_text``, adding its original ``status`` and an ``edits`` count.

    Each edit applies to the latest file saved before it. A missing file starts empty. An invalid
    file is left unchanged, since overwriting it would unban every id it contained.
    """
    parsed = materialize(parse_files(files))
    constant_key = F.lit(0).alias("all")
    with_file = join_asof_backward(
        _edits_to_commands(edits).select("*", constant_key),
        parsed.select(constant_key, "saved_at", "file_id"),
        key="all",
        time="edited_at",
        order=["saved_at", "file_id"],
        name="file",
    )
    matched_edits = with_file.select(
        "file.file_id", "product_id", *EDIT_ORDER, "bans"
    ).dropna()
    latest_edits = materialize(
        last_per_key(
            matched_edits, ["file_id", "product_id"], EDIT_ORDER, edits=F.count("*")
        )
    )
    listed = parsed.select("file_id", F.explode("banned_ids").alias("product_id"))
    banned_id = F.when(F.coalesce("bans", F.lit(True)), F.col("product_id"))
    updated_lists = (
        listed.join(latest_edits, ["file_id", "product_id"], "full")
        .groupBy("file_id")
        .agg(
            F.sort_array(F.collect_list(banned_id)).alias("banned_ids"),
            F.sum("edits").alias("edits"),
        )
    )
    should_rewrite = F.col("status").isin("ok", "missing") & (F.col("edits") > 0)
    text = F.when(should_rewrite, to_json_object(["banned_ids"])).otherwise(
        F.col("file_text")
    )
    edited = (
        parsed.drop("banned_ids")
        .join(updated_lists, "file_id", "left")
        .fillna(0, "edits")
    )
    return edited.withColumn("file_text", text).drop("banned_ids")


def _is_ban() -> Column:
    """Return true for a ban, false for an unban, and null for an unknown command or a null id."""
    command = F.col("command")
    return F.when(
        command.isin(BAN, UNBAN) & F.col("product_id").isNotNull(), command == BAN
    )


def _edits_to_commands(edits: DataFrame) -> DataFrame:
    return edits.select("product_id", *EDIT_ORDER, _is_ban().alias("bans")).dropna(
        subset="bans"
    )


def _build_command_history(denylist: DataFrame, edits: DataFrame) -> DataFrame:
    """Union all commands with an initial ban per listed id, whose null order columns sort first."""
    initial_bans = with_ban_times(denylist).withColumn("bans", F.lit(True))
    commands = _edits_to_commands(edits).withColumn("banned_since", F.col("edited_at"))
    return commands.unionByName(initial_bans, allowMissingColumns=True)


def _batch_outcome(
    denylist: DataFrame, ids: DataFrame, if_listed: str, if_unlisted: str
) -> DataFrame:
    listed = denylist.select("product_id", F.lit(True).alias("listed"))
    requested = ids.select("product_id", F.lit(False).alias("listed"))
    request_count = F.count_if(~F.col("listed"))
    status = (
        F.when(request_count == 0, "kept")
        .when(F.bool_or("listed"), if_listed)
        .otherwise(if_unlisted)
    )
    return (
        listed.unionByName(requested)
        .dropna()
        .groupBy("product_id")
        .agg(status.alias("status"), request_count.alias("requests"))
    )
