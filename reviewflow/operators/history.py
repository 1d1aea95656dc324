"""What was known when: the state of raw days, reviews and venues at earlier times.

A load counts from the night it arrived until the night of the file's next
load. A night is a calendar date of ``loaded_at``. All nights are worked out in
one job from these spans, so a night's figures never depend on later loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.functions.geo import normalize_country
from reviewflow.functions.json import json_number, json_text, json_wall_time
from reviewflow.operators.entities import VENUE_FIELDS, mart_inputs
from reviewflow.operators.mart import MART_KEYS, join_state_regions
from reviewflow.operators.staging import COPY_ORDER, dedupe_earliest, stage_fields
from reviewflow.sources.raw import LOAD_KEY, review_elements

FOREVER = "9999-12-31"
MART_INPUTS = ("country_raw", "state_code", "city_name", "price_level", "user_type", "review_score")


def load_spans(raw: DataFrame) -> DataFrame:
    """``file_name, loaded_at, since, until``: the nights at whose end a load is its file's latest (``until`` excluded).

    A load that another of the same night supersedes has none and is left out.
    """
    later = F.lead("loaded_at").over(Window.partitionBy("file_name").orderBy("loaded_at"))
    spans = raw.select(*LOAD_KEY).distinct().withColumn("next", later)
    until = F.coalesce(F.col("next").cast("date"), F.lit(FOREVER).cast("date"))
    return spans.select(*LOAD_KEY, F.col("loaded_at").cast("date").alias("since"), until.alias("until")).where("since < until")


def counted_spans(copies: DataFrame) -> DataFrame:
    """The nights over which each copy is the one that counts for its review on its day: the first by file name, then position.

    A review has a row for each such span, however many nights it lasts.
    """
    order = (F.col("file_name").asc(), F.col("pos").asc())
    copies = dedupe_earliest(copies, ("partition_date", "review_id", "since", "until"), order)
    held = F.sort_array(F.collect_list(F.struct("file_name", "pos", "since", "until", "review_score")))
    reviews = copies.groupBy("partition_date", "review_id").agg(held.alias("copies"))
    turns = F.array_sort(F.array_distinct(F.concat("copies.since", "copies.until")))

    def span(since: Column, place: Column) -> Column:
        known = F.filter("copies", lambda c: (c["since"] <= since) & (since < c["until"]))
        return F.struct(since.alias("since"), F.get("turns", place + 1).alias("until"), F.get(known, F.lit(0)).alias("copy"))

    spans = reviews.withColumn("turns", turns).select("partition_date", F.explode(F.transform("turns", span)).alias("span"))
    return spans.where("span.copy is not null").select("partition_date", "span.since", "span.until", "span.copy.review_score")


def day_reloads(raw: DataFrame) -> DataFrame:
    """Per night and day reloaded that night: the day's reviews and total score as known then, and the change since.

    A night reloads every day that had a load. ``count_change`` compares with the last earlier night that
    reloaded the day, and is NULL on its first.
    """
    nights = raw.where("partition_date is not null").select(F.col("loaded_at").cast("date").alias("loaded_on"), "partition_date").distinct()
    fields = review_elements(raw.where("partition_date is not null")).select(
        *LOAD_KEY, "partition_date", "pos", "review_id", json_number("document", "$.score").alias("review_score")
    )
    spans = counted_spans(fields.join(load_spans(raw), list(LOAD_KEY))).groupBy("partition_date", "since", "until").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("total")
    )
    totals = nights.join(spans, "partition_date").where("since <= loaded_on and loaded_on < until").groupBy("loaded_on", "partition_date").agg(
        F.sum("reviews").alias("review_count"), F.sum("total").alias("review_score_total")
    )
    counted = nights.join(totals, ["loaded_on", "partition_date"], "left").withColumn("review_count", F.coalesce("review_count", F.lit(0)))
    before = F.lag("review_count").over(Window.partitionBy("partition_date").orderBy("loaded_on"))
    return counted.withColumn("count_change", F.col("review_count") - before)


def staged_changes(raw: DataFrame) -> DataFrame:
    """Per night, the reviews that enter (``sign`` 1) or leave (-1) full staging, with what the aggregate reads of them.

    A staged review can only change on nights when a load with it begins or ceases to count. Of
    copies that count over the same nights only the first can ever be staged, which keeps a hot id small.
    """
    fields = mart_inputs(review_elements(raw), carry=(*LOAD_KEY, "pos"))
    copies = dedupe_earliest(fields.join(load_spans(raw), list(LOAD_KEY)), ("review_id", "since", "until"))
    nights = copies.select("review_id", F.explode(F.array("since", "until")).alias("night")).distinct()
    nights = nights.where(F.col("night") < F.lit(FOREVER)).select(F.col("review_id").alias("_id"), "night")
    known = copies.join(nights, copies["review_id"].eqNullSafe(nights["_id"]) & (F.col("since") <= F.col("night")) & (F.col("night") < F.col("until")))
    staged = dedupe_earliest(known, ("_id", "night")).select("_id", "night", F.struct("partition_date", *MART_INPUTS).alias("row"))
    in_time = Window.partitionBy("_id").orderBy("loaded_on")
    seen = nights.withColumnsRenamed({"_id": "_known_id", "night": "_night"})
    both = seen.join(staged, seen["_known_id"].eqNullSafe(staged["_id"]) & (seen["_night"] == staged["night"]), "left")
    both = both.select(F.col("_known_id").alias("_id"), F.col("_night").alias("loaded_on"), "row")
    steps = both.withColumn("before", F.lag("row").over(in_time)).where(~F.col("row").eqNullSafe(F.col("before")))
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")), F.struct(F.lit(1).alias("sign"), "row"))
    return steps.select("loaded_on", F.explode(signed).alias("step")).where("step.row is not null").select("loaded_on", "step.sign", "step.row.*")


def mart_changes(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per night and group of the aggregate, by how much its figures changed; groups left as they were have no row.

    Added up over all nights, the changes give the full build's aggregate.
    """
    changes = staged_changes(raw).withColumn("country_code", normalize_country(F.col("country_raw")))
    score = F.col("sign") * F.col("review_score")
    sums = join_state_regions(changes, lookup).groupBy("loaded_on", *MART_KEYS).agg(
        F.sum("sign").alias("count_change"),
        F.sum(F.when(score.isNotNull(), F.col("sign")).otherwise(0)).alias("scored_change"),
        F.round(F.coalesce(F.sum(score), F.lit(0.0)), 6).alias("score_total_change"),
    )
    return sums.where("count_change != 0 or scored_change != 0 or score_total_change != 0")


def mart_of_changes(changes: DataFrame) -> DataFrame:
    """The aggregate that logged changes add up to."""
    sums = changes.groupBy(*MART_KEYS).agg(
        F.sum("count_change").alias("review_count"), F.sum("scored_change").alias("_scored"), F.sum("score_total_change").alias("_total")
    )
    total = F.when(F.col("_scored") > 0, F.round("_total", 6)).alias("review_score_total")
    return sums.where("review_count > 0").select(*MART_KEYS, "review_count", total)


# What a venue's reviews tell about it ----------------------------------------------------------

PLACE = ("city_name", "country_code", "state_code", "price_level")
ATTRIBUTES = ("venue_name", "address", *PLACE)


def venue_sightings(raw: DataFrame) -> DataFrame:
    """What each staged review with an id tells about its venue, and when it was written; no document is moved."""
    paths = {name: path for name, path, _ in VENUE_FIELDS if name in ("venue_id", *ATTRIBUTES)}
    told = [json_text("document", path).alias(name) for name, path in paths.items()]
    written = json_wall_time("document", "$.date").alias("review_timestamp")
    return stage_fields(raw, lambda elements: elements.select(*COPY_ORDER, written, *told)).where("review_id is not null")


def _blocks(rows: DataFrame) -> DataFrame:
    """Cut a venue's rows by day, so that a venue with any share of all reviews is spread over many tasks."""
    return rows.withColumn("_block", F.col("review_timestamp").cast("date"))


def _carried(rows: DataFrame, latest: dict[str, Column]) -> DataFrame:
    """Add the greatest of each value in ``latest`` over the venue's earlier blocks."""
    blocks = rows.groupBy("venue_id", "_block").agg(*[F.max(value).alias(name) for name, value in latest.items()])
    earlier = Window.partitionBy("venue_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = blocks.select("venue_id", "_block", *[F.max(name).over(earlier).alias(name) for name in latest])
    return rows.join(sums, ["venue_id", "_block"], "left")


def venue_as_of_review(venues: DataFrame) -> DataFrame:
    """Fill a review's missing place and price level with what the venue's earlier reviews last told.

    ``venues`` holds ``review_id, partition_date, venue_id, review_timestamp`` and the four columns. Each
    column is filled alone, from the latest earlier review that has it (ties: the largest review id).
    ``filled`` names the filled ones. Rows without a venue or a timestamp stay as they are.
    """
    dated = F.col("venue_id").isNotNull() & F.col("review_timestamp").isNotNull()
    columns = ["review_id", "partition_date", "venue_id", *PLACE]
    told = {f"_{c}": F.when(F.col(c).isNotNull(), F.struct("review_timestamp", "review_id", F.col(c).alias("value"))) for c in PLACE}
    rows = _carried(_blocks(venues.where(dated)), told)
    # Only reviews of a smaller timestamp count, so the frame ends one microsecond earlier.
    moment = F.unix_micros(F.col("review_timestamp").cast("timestamp"))
    same_day = Window.partitionBy("venue_id", "_block").orderBy(moment).rangeBetween(Window.unboundedPreceding, -1)
    known = {name: F.coalesce(F.max(value).over(same_day), F.col(name))["value"] for name, value in told.items()}
    rows = rows.withColumns(known)
    missing = [F.when(F.col(c).isNull() & F.col(f"_{c}").isNotNull(), F.lit(c)) for c in PLACE]
    filled = rows.select(*columns[:3], *[F.coalesce(c, f"_{c}").alias(c) for c in PLACE], F.array_compact(F.array(*missing)).alias("filled"))
    return filled.unionByName(venues.where(~dated).select(*columns, F.array().cast("array<string>").alias("filled")))


def venue_history(venues: DataFrame) -> DataFrame:
    """Periods in which all reviews of a venue told the same: ``valid_from``, ``valid_to`` (excluded) and the attributes.

    ``venues`` holds ``review_id, venue_id, review_timestamp`` and the attributes, NULL being a value. Of reviews
    at the same moment that with the largest id counts. Periods of a venue neither overlap nor leave gaps.
    """
    known = venues.where("venue_id is not null and review_timestamp is not null")
    row = F.struct("review_timestamp", "review_id", F.struct(*ATTRIBUTES).alias("told"))
    moments = known.groupBy("venue_id", "review_timestamp").agg(F.max(row).alias("_row")).select("venue_id", "review_timestamp", "_row")
    same_day = Window.partitionBy("venue_id", "_block").orderBy("review_timestamp")
    rows = _carried(_blocks(moments), {"_last": F.col("_row")})
    before = F.coalesce(F.lag("_row").over(same_day), F.col("_last"))["told"]
    starts = rows.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_row.told")))
    # A period ends where the venue's next one starts: later that day, or on the next day with a start.
    firsts = starts.groupBy("venue_id", "_block").agg(F.min("review_timestamp").alias("_first"))
    following = F.lead("_first").over(Window.partitionBy("venue_id").orderBy("_block")).alias("_next_day")
    ends = starts.join(firsts.select("venue_id", "_block", following), ["venue_id", "_block"])
    until = F.coalesce(F.lead("review_timestamp").over(same_day), F.col("_next_day"))
    return ends.select("venue_id", F.col("review_timestamp").alias("valid_from"), until.alias("valid_to"), "_row.told.*")
