"""Headline feed: validation, lexicon-and-rules sentiment, daily aggregates.

Scoring runs inside each row with array higher-order functions (``transform``,
``exists``, ``aggregate``), so a headline is scored without an explode, a
join or a shuffle.  The lexicon reaches the rows either as one broadcast row
holding a token map (when its size is checked to be small) or, beyond that
bound, through an exploded token join that Spark plans by runtime size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.columns import WHITE_SPACE_CLASS, leading_day, strip_white_space

# Accepted publication stamps (after trimming): a date, optionally followed by
# 'T' or one space and HH:mm or HH:mm:ss, optionally with +hh:mm/-hh:mm or Z.
PUBLISHED_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:[+-]\d{2}:\d{2}|Z)?)?$"
)

# Scoring constants of the published rule-based method (Hutto and Gilbert, 2014).
CAPS_BOOST = 0.733
MODIFIER_STEP = 0.293
MODIFIER_DISTANCE_SCALE = (1.0, 0.95, 0.9)
NEGATION_SCALE = -0.74
BEFORE_CONTRAST_SCALE = 0.5
AFTER_CONTRAST_SCALE = 1.5
EXCLAMATION_STEP = 0.292
EXCLAMATION_CAP = 4
QUESTION_STEP = 0.18
QUESTION_MANY = 0.96
NORMALIZATION_ALPHA = 15.0

DEFAULT_START = "2020-01-31"
DEFAULT_END = "2024-12-30"


# ------------------------------------------------------------------ cleaning

def published_day(published: str | Column = "published") -> Column:
    """Day of a valid publication stamp (wall clock kept, offset ignored), else NULL."""
    text = strip_white_space(published)
    return F.when(text.rlike(PUBLISHED_PATTERN), leading_day(text))


def first_deliveries(headlines: DataFrame) -> DataFrame:
    """One row per story id: its earliest-received delivery (a partial-aggregated min)."""
    first = F.min(F.struct("received_at", "published", "title"))
    return headlines.groupBy("headline_id").agg(first.alias("f")).select(
        "headline_id", "f.received_at", "f.published", "f.title"
    )


def failure_reason() -> Column:
    """Why a story with ``date`` and ``title`` can't be used; NULL for a clean one."""
    return F.when(F.col("date").isNull(), F.lit("bad_date")).when(F.col("title").isNull() | (F.col("title") == ""), F.lit("no_title"))


def validate_stories(headlines: DataFrame) -> DataFrame:
    """Stories with ``date`` and a failure ``reason`` (NULL when the story is clean)."""
    stories = first_deliveries(headlines).withColumn("date", published_day("published"))
    return stories.withColumn("reason", failure_reason())


def clean_headlines(headlines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one row per usable story id, and the failing stories with a reason."""
    stories = validate_stories(headlines)
    clean = stories.where(F.col("reason").isNull()).select("headline_id", "date", "title")
    quarantine = stories.where(F.col("reason").isNotNull()).select(
        "headline_id", "published", "title", "received_at", "reason"
    )
    return clean, quarantine


def title_normal_form(title: str | Column = "title") -> Column:
    """Trimmed, white-space runs collapsed to one space, case-folded."""
    t = F.regexp_replace(strip_white_space(title), f"{WHITE_SPACE_CLASS}+", " ")
    return F.lower(F.upper(t))


# ------------------------------------------------------------------- scoring

def title_tokens(title: str | Column = "title") -> Column:
    """Split on white space, strip non-alphanumerics from token ends, keep tokens of 2+ chars."""
    t = title if isinstance(title, Column) else F.col(title)
    parts = F.split(t, f"{WHITE_SPACE_CLASS}+")
    stripped = F.transform(parts, lambda p: F.regexp_replace(p, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    return F.filter(stripped, lambda p: F.length(p) >= 2)


def _is_caps(token: Column) -> Column:
    return (token == F.upper(token)) & (token != F.lower(token))


def with_rule_score(looked: DataFrame, title: str = "title") -> DataFrame:
    """Add ``score`` in [-1, 1] from per-token arrays ``tokens``, ``valences`` and ``kinds``.

    ``valences[i]`` is the lexicon valence of token i or NULL; ``kinds[i]`` is
    'booster', 'dampener', 'negator', 'contrast' or NULL.  Each intermediate
    is its own projection: the optimizer does not inline a higher-order
    function into several consumers, so every array is computed once per row.
    """
    tokens, kinds = F.col("tokens"), F.col("kinds")
    caps = F.col("_caps")
    cap_diff = F.col("_cap_diff")
    contrast = F.col("_contrast")  # 1-based position of the first contrast token, 0 when absent

    def adjusted(v: Column, i: Column) -> Column:
        shift = F.when(cap_diff & F.get(caps, i), F.lit(CAPS_BOOST)).otherwise(F.lit(0.0))
        negated = F.lit(False)
        for d, scale in enumerate(MODIFIER_DISTANCE_SCALE, start=1):
            k = F.get(kinds, i - d)
            shift = shift + F.when(k == "booster", F.lit(MODIFIER_STEP * scale)).when(
                k == "dampener", F.lit(-MODIFIER_STEP * scale)
            ).otherwise(F.lit(0.0))
            negated = negated | F.coalesce(k == "negator", F.lit(False))
        v1 = v + F.signum(v) * shift
        v2 = F.when(negated, v1 * NEGATION_SCALE).otherwise(v1)
        pos = i + 1
        return (
            F.when((contrast > 0) & (pos < contrast), v2 * BEFORE_CONTRAST_SCALE)
            .when((contrast > 0) & (pos > contrast), v2 * AFTER_CONTRAST_SCALE)
            .otherwise(v2)
        )

    t = F.col(title)
    bangs = F.least(F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit(""))), F.lit(EXCLAMATION_CAP))
    questions = F.length(t) - F.length(F.replace(t, F.lit("?"), F.lit("")))
    amp = bangs * EXCLAMATION_STEP + F.when(questions > 3, F.lit(QUESTION_MANY)).when(
        questions > 1, questions * QUESTION_STEP
    ).otherwise(F.lit(0.0))
    s = F.col("_s")
    s2 = F.col("_s2")
    out = (
        looked.withColumn("_caps", F.transform(tokens, _is_caps))
        .withColumn("_cap_diff", F.exists(caps, lambda c: c) & F.exists(caps, lambda c: ~c))
        .withColumn("_contrast", F.array_position(kinds, "contrast"))
        .withColumn(
            "_contrib",
            F.filter(
                F.transform(F.col("valences"), lambda v, i: F.when(v.isNotNull(), adjusted(v, i))),
                lambda x: x.isNotNull(),
            ),
        )
        .withColumn("_s", F.aggregate(F.col("_contrib"), F.lit(0.0), lambda acc, x: acc + x))
        .withColumn("_amp", amp)
        .withColumn("_s2", F.when(s > 0, s + F.col("_amp")).when(s < 0, s - F.col("_amp")).otherwise(s))
        .withColumn(
            "score",
            F.when(F.size("_contrib") > 0, F.bround(s2 / F.sqrt(s2 * s2 + NORMALIZATION_ALPHA), 4)).otherwise(F.lit(0.0)),
        )
    )
    return out.drop("_caps", "_cap_diff", "_contrast", "_contrib", "_s", "_amp", "_s2")


def _unique(words: DataFrame, value: str) -> DataFrame:
    """A word list by lower-case token; a repeated token is an error, as its meaning is open."""
    repeated = F.raise_error(F.concat(F.lit("the word list repeats the token "), F.col("low")))
    return words.groupBy(F.col("token").alias("low")).agg(F.count("*").alias("n"), F.first(value).alias(value)).select(
        "low", F.when(F.col("n") > 1, repeated.cast(words.schema[value].dataType)).otherwise(F.col(value)).alias(value)
    )


def _look_up(stories: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Each token's valence and kind: explode, join, regroup by story; its cost hardly depends on the lists' size."""
    toks = stories.select("headline_id", F.posexplode(title_tokens("title")).alias("pos", "token"))
    toks = toks.withColumn("low", F.lower("token"))
    lex, mods = _unique(lexicon, "valence"), _unique(modifiers, "kind")
    looked = toks.join(lex, "low", "left").join(mods, "low", "left")
    arrays = looked.groupBy("headline_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "token", "valence", "kind"))).alias("t")
    )
    arrays = arrays.select(
        "headline_id",
        F.col("t.token").alias("tokens"),
        F.col("t.valence").alias("valences"),
        F.col("t.kind").alias("kinds"),
    )
    return stories.join(arrays, "headline_id", "left").withColumns(
        {c: F.coalesce(F.col(c), F.array()) for c in ("tokens", "valences", "kinds")}
    )


def score_headlines(stories: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Add ``score`` to clean stories (headline_id, date, title)."""
    return with_rule_score(_look_up(stories, lexicon, modifiers)).drop("tokens", "valences", "kinds")


# ------------------------------------------------------------ daily series

def daily_sentiment(scored: DataFrame) -> DataFrame:
    """Mean score and headline count per date with news (no range, no smoothing)."""
    return scored.groupBy("date").agg(
        F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("headlines")
    )


def macro_sentiment(scored: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Daily macro sentiment inside [start, end] with a three-news-day smoothed mean.

    News days are aggregated first (partial aggregation absorbs a day that
    carries a large share of the feed), so the smoothing window runs over a
    one-row-per-date table bounded by the calendar.  The first two news days
    have no full three-day frame and are dropped.
    """
    in_range = scored.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    daily = in_range.groupBy("date").agg(
        F.avg("score").alias("macro_sentiment"), F.count(F.lit(1)).alias("macro_news_volume")
    )
    return smoothed(daily)


def smoothed(daily: DataFrame) -> DataFrame:
    """Add the three-news-day mean to a table of one row per news day, and drop its first two days."""
    w = Window.orderBy("date")
    return (
        daily.withColumn("macro_sentiment_3d", F.avg("macro_sentiment").over(w.rowsBetween(-2, 0)))
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") >= 3)
        .select("date", "macro_sentiment", "macro_news_volume", "macro_sentiment_3d")
    )


def sentiment_by_publisher(scored: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Each outlet's part in a day's sentiment, from scored stories with the ``publisher`` of their first delivery.

    Returns date, publisher, mean_score, headlines, share of the day's stories and others_mean_score
    (the day without the outlet; NULL if it has no other).  A NULL publisher is an outlet of its own.
    """
    rows = scored.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    own = rows.groupBy("date", "publisher").agg(F.sum("score").alias("score"), F.count("*").alias("headlines"))
    day = own.groupBy("date").agg(F.sum("score").alias("day_score"), F.sum("headlines").alias("day_headlines"))
    return own.join(day, "date").select(
        "date",
        "publisher",
        (F.col("score") / F.col("headlines")).alias("mean_score"),
        "headlines",
        (F.col("headlines") / F.col("day_headlines")).alias("share"),
        F.try_divide(F.col("day_score") - F.col("score"), F.col("day_headlines") - F.col("headlines")).alias("others_mean_score"),
    )


def ticker_sentiment(scored: DataFrame, tags: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Daily sentiment of each ticker from the stories tagged with it, smoothed over its last three news days.

    ``tags`` has headline_id and ticker; repeated pairs count once, and tags of unknown stories
    nowhere.  Like the macro series, each ticker's starts with its third news day.
    """
    rows = scored.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    tagged = rows.join(tags.select("headline_id", "ticker").distinct(), "headline_id")
    daily = tagged.groupBy("ticker", "date").agg(F.avg("score").alias("ticker_sentiment"), F.count("*").alias("ticker_news_volume"))
    own = Window.partitionBy("ticker").orderBy("date")
    smooth = daily.withColumns({"ticker_sentiment_3d": F.avg("ticker_sentiment").over(own.rowsBetween(-2, 0)), "day": F.row_number().over(own)})
    return smooth.where("day >= 3").drop("day")
