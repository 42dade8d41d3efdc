"""Classification and typed parsing of topic records.

One rule decides what every record is:

* ``malformed`` - NULL, or not exactly one strict JSON object;
* ``invalid``   - an object lacking a well-formed ``id``, ``timestamp_ms``,
  ``created_at``, ``text`` or ``user.screen_name``, or with a non-boolean
  ``retweeted``;
* ``reply``     - a valid tweet whose top-level ``in_reply_to_status_id`` is
  present and not null, whatever its value;
* ``kept``      - every other valid tweet.

The quarantine side output, the reply filter and all analytics read the same
columns produced here, so the stores and the reports never disagree on a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.functions import json as J
from murmuration.functions.calendar import utc_parts

MALFORMED, INVALID, REPLY, KEPT = "malformed", "invalid", "reply", "kept"
VALID_OUTCOMES = (REPLY, KEPT)


def _outcome(ok_json: Column, id_: Column, ts: Column, created: Column, text: Column,
             handle: Column, retweeted_ok: Column, reply: Column) -> Column:
    required = (
        id_.isNotNull() & ts.isNotNull() & created.isNotNull() & text.isNotNull()
        & handle.isNotNull() & retweeted_ok
    )
    return (
        F.when(~ok_json, F.lit(MALFORMED))
        .when(~required, F.lit(INVALID))
        .when(reply, F.lit(REPLY))
        .otherwise(F.lit(KEPT))
    )


def _digits_to_long(kind: Column, text: Column, max_value: int | None = None) -> Column:
    # a JSON integer within BIGINT parses as BIGINT; a float with a zero
    # fraction (5.0, -0.0) parses as DECIMAL(p,0), like integers beyond BIGINT,
    # and is no integer literal; strings must be ASCII digits
    usable = kind.isin("BIGINT", "STRING") & J.only_digits(text)
    value = F.when(usable, text.try_cast("bigint"))
    return value if max_value is None else F.when(value <= F.lit(max_value), value)


def parse_records(topic: DataFrame, value: str = "value") -> DataFrame:
    """Add the outcome and the typed tweet fields to every row of ``topic``.

    Adds: ``outcome``, ``id``, ``timestamp_ms``, ``created_at``, ``text``,
    ``screen_name``, ``user_id``, ``reply``, ``retweeted``, ``is_retweet`` and
    keeps the parsed VARIANT (``_parsed``) for further field access.  The parse
    runs once per row, and so does every field lookup (see
    :func:`murmuration.functions.json.extract_once`).  Rows repeating a seq
    stay; callers that count records narrow their columns first and then call
    :func:`distinct_records`.
    """
    df = J.parse_once(topic, value)
    df = J.extract_once(df, {
        "_ok": F.coalesce(J.is_single_object(value), F.lit(False)),
        "_id_t": J.type_of("id"),
        "_id_txt": J.raw_text("id"),
        "_ts_t": J.type_of("timestamp_ms"),
        "_ts_txt": J.raw_text("timestamp_ms"),
        "_created_t": J.type_of("created_at"),
        "_created": J.raw_text("created_at"),
        "_text_t": J.type_of("text"),
        "_text": J.raw_text("text"),
        "_handle_t": J.type_of("user.screen_name"),
        "_handle": J.raw_text("user.screen_name"),
        "_uid_t": J.type_of("user.id"),
        "_uid": F.expr(f"try_variant_get({J.PARSED}, '$[0].user.id', 'bigint')"),
        "_rt_t": J.type_of("retweeted"),
        "_rt": F.expr(f"try_variant_get({J.PARSED}, '$[0].retweeted', 'boolean')"),
        "_marker_t": J.type_of("in_reply_to_status_id"),
        "is_retweet": J.present_not_null("retweeted_status"),
    })
    def is_string(t: str) -> Column:
        return F.col(t) == "STRING"

    fields = {
        "id": _digits_to_long(F.col("_id_t"), F.col("_id_txt")),
        "timestamp_ms": _digits_to_long(F.col("_ts_t"), F.col("_ts_txt"), J.MAX_EPOCH_MS),
        "created_at": F.when(is_string("_created_t"), F.col("_created")),
        "text": F.when(is_string("_text_t"), F.col("_text")),
        "screen_name": F.when(is_string("_handle_t"), F.col("_handle")),
    }
    retweeted_ok = F.col("_rt_t").isNull() | F.col("_rt_t").isin("BOOLEAN", "VOID")
    reply = F.col("_marker_t").isNotNull() & (F.col("_marker_t") != "VOID")
    outcome = _outcome(F.col("_ok"), fields["id"], fields["timestamp_ms"], fields["created_at"],
                       fields["text"], fields["screen_name"], retweeted_ok, reply)
    integer_uid = F.col("_uid_t") == "BIGINT"
    out = df.select(
        *topic.columns, J.PARSED, "is_retweet",
        outcome.alias("outcome"),
        *[c.alias(n) for n, c in fields.items()],
        F.when(integer_uid, F.col("_uid")).alias("user_id"),
        F.when(F.col("_rt_t") == "BOOLEAN", F.col("_rt")).alias("retweeted"),
    )
    return out.withColumn("reply", F.col("outcome") == REPLY).select(
        *topic.columns, J.PARSED, "outcome", *fields, "user_id", "reply", "retweeted", "is_retweet"
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per seq.  Rows sharing a seq are copies, so any survivor is exact.

    Because copies agree in every column, a plain ``distinct`` is exact: it is a
    keys-only hash aggregate that combines on the map side.  Call it after
    projecting the few columns a query needs, so the shuffle moves narrow rows.
    """
    return df.distinct()


def unique_records(topic: DataFrame) -> DataFrame:
    """The topic with one row per seq; only records whose seq repeats are compared.

    Copies of a record are rare (reconnect repeats), so a pass over the seq
    column alone finds the repeated seqs.  Each task holds its share of those
    in a hash table and lets the records stream past it: whole records are
    never sorted or kept in memory, except the repeated ones, which are
    deduplicated.
    """
    repeated = topic.groupBy("seq").count().where(F.col("count") > 1).select("seq").hint("shuffle_hash")
    singles = topic.join(repeated, "seq", "left_anti")
    copies = topic.join(repeated, "seq", "left_semi").distinct()
    return singles.unionByName(copies)


def valid(df: DataFrame) -> DataFrame:
    """Records that are tweets: replies and kept ones."""
    return df.where(F.col("outcome").isin(*VALID_OUTCOMES))


def kept(df: DataFrame) -> DataFrame:
    """Records the stores take: valid tweets that are not replies."""
    return df.where(F.col("outcome") == KEPT)


def wide_columns(include_seq: bool = True) -> list[Column]:
    """The 14 columns of the time-bucketed wide row, computed from a parsed record.

    Calendar parts are UTC; ``id_str`` is the decimal text of ``id`` whatever the
    payload says; both counters are 0; ``entities`` and ``user`` are compact
    JSON; ``raw_tweet`` is the record byte for byte.
    """
    parts = utc_parts(F.col("timestamp_ms"))
    cols = [F.col("seq")] if include_seq else []
    return cols + [
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["date"].alias("date"),
        parts["hour"].alias("hour"),
        F.col("id"),
        F.col("id").cast("string").alias("id_str"),
        F.col("created_at"),
        F.col("screen_name").alias("tweet_handle"),
        F.col("text"),
        F.lit(0).cast("smallint").alias("favourite_count"),
        F.lit(0).cast("smallint").alias("retweet_count"),
        J.compact_member("entities").alias("entities"),
        J.compact_member("user").alias("user"),
        F.col("value").alias("raw_tweet"),
    ]


_DOC_MEMBERS = ("_id", "tweet_handle", "retweet")


def document_json(value: str = "value") -> Column:
    """The record object as JSON with ``_id``, ``tweet_handle`` and ``retweet`` set.

    ``retweet`` is JSON null when the tweet has none; every other member keeps
    its value.  When none of the three names occurs anywhere in the record as
    a quoted string, no member can carry them, so the members are appended to
    the record's own text (whose numbers and escapes stay as sent), unless escaped
    letters could spell a name in another way.  Otherwise
    the object is rebuilt from its parsed form without the old members.
    """
    v = F.col(value)
    clean = ~v.rlike(r"\\u00[567]")
    for name in _DOC_MEMBERS:
        clean = clean & ~v.contains(f'"{name}"')
    # JSON white space, spelled as Spark SQL string escapes
    trimmed = f"trim(TRAILING ' \\t\\n\\r' FROM `{value}`)"
    appended = F.concat(
        # the record without its closing brace
        F.expr(f"substring({trimmed}, 1, length({trimmed}) - 1)"),
        F.lit(',"_id":'), F.col("id").cast("string"),
        F.lit(',"tweet_handle":'), F.to_json(F.col("screen_name").cast("variant")),
        F.lit(',"retweet":'), F.coalesce(F.col("retweeted").cast("string"), F.lit("null")),
        F.lit("}"),
    )
    rebuilt = J.set_members({
        "_id": F.col("id"),
        "tweet_handle": F.col("screen_name"),
        "retweet": F.col("retweeted"),
    })
    return F.when(clean, appended).otherwise(rebuilt)


def document_columns() -> list[Column]:
    """A document-store row: ``_id``, ``tweet_handle``, ``retweet`` and the JSON ``doc``."""
    return [
        F.col("id").alias("_id"),
        F.col("screen_name").alias("tweet_handle"),
        F.col("retweeted").alias("retweet"),
        document_json().alias("doc"),
    ]
