"""Jobs that process chat events and their sentiment scores."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, pmod, xxhash64

from tideweir.functions.numbers import floor_to_multiple
from tideweir.functions.times import SECOND, to_nanos
from tideweir.models.sentiment import (
    SentimentModel,
    classify_sentiment,
    from_probability,
    lexicon_model,
    train_sentiment_model,
)
from tideweir.models.word_evidence import WordEvidenceModel
from tideweir.operators.censoring import Censor, term_usage
from tideweir.operators.chat import (
    AUTHOR,
    DRAFTS,
    MESSAGE_KEY,
    MESSAGES,
    is_sent,
    room_view,
    verdicts,
)
from tideweir.operators.drafts import (
    QUIET_PERIOD,
    select_edits_and_sends,
    edits_to_bursts,
)
from tideweir.operators.frames import FRAME_SPAN, encode_frames, unpack_frames
from tideweir.operators.messages import message_key
from tideweir.operators.shaping import merge_topics, with_lineage
from tideweir.operators.typing_activity import (
    TYPING_TIMEOUT,
    extract_draft_moods,
    filter_typing_events,
)
from tideweir.session import shuffled, spread
from tideweir.sinks.tables import AppendTable, KeyedTable, read_table
from tideweir.sinks.topics import MESSAGES_PER_TASK, TopicFolder
from tideweir.sources.files import read_parquet, stream_files
from tideweir.sources.schemas import BANNED_TERMS, CHAT_EVENTS, CHAT_SCORES
from tideweir.sources.word_lists import read_word_list
from tideweir.streaming import stateful
from tideweir.streaming.event_time import (
    DEFAULT_ALLOWED_LATENESS,
    DraftPublisher,
    SessionTracker,
)
from tideweir.streaming.revisions import (
    BurstMerger,
    FramePacker,
    MoodPanel,
    SentimentMatcher,
    union_chat_and_verdicts,
)
from tideweir.streaming.runner import (
    RUN_ONCE,
    MicroBatch,
    RunOptions,
    fan_out,
    run_per_backlog,
    run_stream,
)

CHAT_STREAM_KEY = ("topic", "room")
FRAME_ARRAYS = {"user_names": "user_name", "chat_messages": "chat_message"}
DEFAULT_ROUTES = {
    "drafts": "topic = 'drafts'",
    "messages": "topic IN ('messages', 'external')",
}
# Map column names to the frame field names that chat clients expect.
FRAME_STRINGS = {"chat_message": "chat-message"}
FRAME_TAGS = {
    "room": "room",
    "user_role": "role",
    "user_name": "name",
    "profile_pic": "profilePic",
    "profile_color": "profilePicColor",
}

_ROOM_BUCKETS = 16


def _chat(spark: SparkSession, source: str, options: RunOptions) -> DataFrame:
    return stream_files(spark, source, CHAT_EVENTS, options.files_per_batch)


def _read_verdict_stream(
    spark: SparkSession, source: str, options: RunOptions
) -> DataFrame:
    return verdicts(
        stream_files(spark, source, CHAT_SCORES, options.files_per_batch), MESSAGES
    )


def _with_room_lineage(chat: DataFrame) -> DataFrame:
    enriched = with_lineage(chat, "room", concat_ws("/", "topic", "room"))
    return enriched.select("seq", "stream_id", "parents", *MESSAGE_KEY, "chat_message")


def _room_bucket(room: Column) -> Column:
    return pmod(xxhash64(room), lit(_ROOM_BUCKETS))


def censor_and_score(
    spark: SparkSession,
    source: str,
    word_list: str,
    output: str,
    *,
    model: SentimentModel | None = None,
    scores: str | None = None,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Append sent messages to ``censored`` (masked) and ``scored`` (unmasked, with sentiment).

    The model scores the uncensored text. ``average_sentiment`` is the running mean per room in
    arrival order. Returns the two tables joined on ``seq``.

    If ``model`` is omitted, it is loaded from ``<output>/model``. If none is saved yet, one is trained on the
    messages in ``source`` and their historical ``scores``. Without ``scores``, a small lexicon model is the fallback.
    """
    model = model or _load_or_train_sentiment_model(
        spark, source, scores, f"{output}/model"
    )
    censored = AppendTable(spark, f"{output}/censored")
    scored = AppendTable(spark, f"{output}/scored")
    censor = Censor(read_word_list(spark, word_list))
    sent_messages = _chat(spark, source, options).where(
        is_sent() & col("chat_message").isNotNull()
    )

    def process_batch(batch: MicroBatch) -> None:
        censored.append(
            censor.apply(batch.rows, "chat_message", "censored_message").drop(
                "chat_message"
            ),
            batch.token,
        )
        classified = batch.keep(classify_sentiment(batch.rows, "chat_message", model))
        averaged = stateful.running_mean(
            batch, classified, "room", "seq", "sentiment", into="average_sentiment"
        )
        scored.append(averaged, batch.token)

    run_stream(
        _with_room_lineage(sent_messages),
        process_batch,
        f"{output}/checkpoint",
        options,
    )
    sentiments = scored.read().select(
        "seq", "label", "score", "sentiment", "average_sentiment"
    )
    return (
        censored.read()
        .select("seq", *MESSAGE_KEY, "censored_message")
        .join(sentiments, "seq")
    )


def _load_or_train_sentiment_model(
    spark: SparkSession, source: str, scores: str | None, path: str
) -> SentimentModel:
    if WordEvidenceModel.is_saved(spark, path):
        return from_probability(WordEvidenceModel.load(spark, path))
    if scores is None:
        return lexicon_model
    model = train_sentiment_model(
        read_parquet(spark, source, CHAT_EVENTS),
        read_parquet(spark, scores, CHAT_SCORES),
    )
    model.save(spark, path)
    return from_probability(model)


def try_blocklist(
    spark: SparkSession, source: str, terms: str, output: str
) -> DataFrame:
    """Censor the full chat history into ``trial`` using the Parquet blocklist ``terms``, and report usage per term.

    ``report`` holds each entry's ``position`` and ``term``, with counts of its ``matches``, ``texts`` and ``rooms``.
    """
    blocklist = read_parquet(spark, terms, BANNED_TERMS)
    trial = KeyedTable(spark, f"{output}/trial", "seq")
    report = KeyedTable(spark, f"{output}/report", "position")
    chat = spread(read_parquet(spark, source, CHAT_EVENTS))
    trial.replace(
        Censor(blocklist).apply(chat, "chat_message", "censored_message", hits="hits")
    )
    report.replace(
        term_usage(blocklist, trial.read(), "hits", "room").withColumnRenamed(
            "groups", "rooms"
        )
    )
    return report.read()


def build_room_view(
    spark: SparkSession, source: str, scores: str, word_list: str, output: str
) -> DataFrame:
    """Rebuild the ``view`` table of the content displayed in each room. Use `read_room` to read a single room."""
    chat = read_parquet(spark, source, CHAT_EVENTS)
    censor = Censor(read_word_list(spark, word_list))
    view_rows = room_view(chat, read_parquet(spark, scores, CHAT_SCORES), censor)
    rebalanced = view_rows.withColumn("room_bucket", _room_bucket(col("room"))).hint(
        "rebalance", "room_bucket"
    )
    view = KeyedTable(spark, f"{output}/view", "seq", partition_by="room_bucket")
    view.replace(rebalanced.sortWithinPartitions("room_bucket", "room", "ts_ns", "seq"))
    return view.read().drop("room_bucket")


def read_room(spark: SparkSession, output: str, room: str) -> DataFrame:
    """Read one room from the stored view, scanning only the partition that contains it."""
    room_filter = (col("room_bucket") == _room_bucket(lit(room))) & (
        col("room") == room
    )
    return read_table(spark, f"{output}/view").where(room_filter).drop("room_bucket")


def route_chat(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    routes: Mapping[str, str] = DEFAULT_ROUTES,
    options: RunOptions = RUN_ONCE,
) -> dict[str, DataFrame]:
    """Route each chat event to every output whose SQL condition in ``routes`` it matches."""

    def filter_for_route(condition: str, chat: DataFrame) -> DataFrame:
        return _with_room_lineage(chat.where(condition)).drop("room")

    tables = {name: AppendTable(spark, f"{output}/routes/{name}") for name in routes}
    batch_handler = fan_out(
        {
            tables[name]: partial(filter_for_route, condition)
            for name, condition in routes.items()
        }
    )
    run_stream(
        _chat(spark, source, options), batch_handler, f"{output}/checkpoint", options
    )
    return {name: table.read() for name, table in tables.items()}


def average_sentiment(
    spark: SparkSession, source: str, output: str, *, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Append each incoming sentiment score to ``averages``, with its room's running ``message_count`` and mean."""
    averages = AppendTable(spark, f"{output}/averages")

    def append_averages(batch: MicroBatch) -> None:
        means = stateful.running_mean(
            batch, batch.rows, "room", "seq", "sentiment", into="average_sentiment"
        )
        averages.append(
            means.drop("running_total").withColumnRenamed(
                "running_count", "message_count"
            ),
            batch.token,
        )

    sentiments = _read_verdict_stream(spark, source, options).select(
        "seq", "room", "sentiment"
    )
    run_stream(sentiments, append_averages, f"{output}/checkpoint", options)
    return averages.read()


def match_sentiment(
    spark: SparkSession,
    source: str,
    scores: str,
    output: str,
    *,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Join each message to its latest score and store it in ``messages``, regardless of the delay between them."""
    matcher = SentimentMatcher(spark, output)
    messages = (
        _chat(spark, source, options)
        .where(is_sent())
        .select("seq", *MESSAGE_KEY, "chat_message")
    )
    run_stream(
        union_chat_and_verdicts(messages, _read_verdict_stream(spark, scores, options)),
        matcher,
        f"{output}/checkpoint",
        options,
    )
    return matcher.messages.read().drop("hour")


def keep_mood_panel(
    spark: SparkSession,
    source: str,
    scores: str,
    output: str,
    *,
    timeout: timedelta = TYPING_TIMEOUT,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Maintain per-second snapshots of each room's typing users and moods in ``panel``, plus their ``sessions``.

    Late chat events and scores are always included. Open sessions are shown as ending at their timeout.
    """
    panel = MoodPanel(spark, output, timeout)
    events = filter_typing_events(_chat(spark, source, options)).select(
        "seq", "topic", *MESSAGE_KEY
    )
    moods = extract_draft_moods(
        stream_files(spark, scores, CHAT_SCORES, options.files_per_batch)
    )
    run_stream(
        union_chat_and_verdicts(events, moods), panel, f"{output}/checkpoint", options
    )
    return panel.panel.read().drop("hour", "slot")


def publish_frames(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    span: timedelta = FRAME_SPAN,
    numbers: Mapping[str, str] | None = None,
    strings: Mapping[str, str] = FRAME_STRINGS,
    tags: Mapping[str, str] = FRAME_TAGS,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Publish the chat backlog to the ``frames`` topic as JSON parameter frames, keyed by room.

    ``numbers``, ``strings`` and ``tags`` map columns to frame field names. Rows are not buffered, so late rows
    for the same span produce an additional frame. Returns each message with its count of decoded ``entries``.
    """
    topic = TopicFolder(spark, f"{output}/frames")
    field_mappings = (numbers or {}, strings, tags)

    def publish_batch(batch: MicroBatch) -> None:
        frames = batch.keep(
            encode_frames(batch.rows, *CHAT_STREAM_KEY, *field_mappings, span)
        )
        topic.publish(frames, ["frame_start_ns", *CHAT_STREAM_KEY], batch.token)

    run_per_backlog(
        _chat(spark, source, options), publish_batch, f"{output}/checkpoint", options
    )
    messages = topic.read()
    join_keys = ["partition_no", "msg_offset"]
    num_partitions = math.ceil(messages.count() / MESSAGES_PER_TASK)
    frame_stats = (
        shuffled(
            unpack_frames(spread(messages), *field_mappings), num_partitions, *join_keys
        )
        .groupBy(*join_keys, "topic_id")
        .agg(
            floor_to_multiple(F.min("ts_ns"), to_nanos(span)).alias("frame_start_ns"),
            count("*").alias("entries"),
        )
    )
    key = message_key().alias("message_key")
    value = col("msg_value").cast("string").alias("message_value")
    # Avoid a broadcast join: frame_stats has one row per message, but Spark sizes it from the compressed topic.
    joined = shuffled(messages, num_partitions, *join_keys).join(
        frame_stats.hint("shuffle_hash"), join_keys
    )
    return joined.select("topic_id", key, "frame_start_ns", "entries", value)


def buffer_chat(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    span: timedelta = FRAME_SPAN,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Group events by topic and room into ``frames`` of parallel arrays. Late rows are merged into their frame."""
    packer = FramePacker(spark, output, CHAT_STREAM_KEY, FRAME_ARRAYS, span)
    events = _chat(spark, source, options).select(
        "seq", "topic", *MESSAGE_KEY, "chat_message"
    )
    run_stream(events, packer, f"{output}/checkpoint", options)
    return packer.frames.read().drop("hour", "seqs")


def settle_drafts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quiet: timedelta = QUIET_PERIOD,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Debounce draft edits, storing the last edit of each burst in ``bursts``, including open bursts.

    Late edits are always included and may merge two stored bursts. `publish_drafts` emits each finalized edit once.
    """
    merger = BurstMerger(spark, output, quiet)
    run_stream(
        edits_to_bursts(_chat(spark, source, options)),
        merger,
        f"{output}/checkpoint",
        options,
    )
    return merger.bursts.read().drop("hour")


def publish_drafts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quiet: timedelta = QUIET_PERIOD,
    lateness: timedelta = DEFAULT_ALLOWED_LATENESS,
    max_jump: timedelta | None = None,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Publish debounced edits with a draft ID to ``drafts``, skipping echoed text, and sent messages to ``messages``.

    The result also includes pending edits as they would be finalized.
    """
    publisher = DraftPublisher(spark, output, quiet, lateness, max_jump)
    run_per_backlog(
        select_edits_and_sends(_chat(spark, source, options)),
        publisher,
        f"{output}/checkpoint",
        options,
    )
    return publisher.read()


def track_typing(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    timeout: timedelta = TYPING_TIMEOUT,
    lateness: timedelta = DEFAULT_ALLOWED_LATENESS,
    max_jump: timedelta | None = None,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Write closed typing sessions to ``settled``. The result also includes open sessions, ending at their timeout."""
    tracker = SessionTracker(spark, output, timeout, lateness, max_jump=max_jump)
    events = filter_typing_events(_chat(spark, source, options)).select(
        "seq", "topic", *MESSAGE_KEY
    )
    run_per_backlog(events, tracker, f"{output}/checkpoint", options)
    return tracker.read()


def track_typing_strictly(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    timeout: timedelta = TYPING_TIMEOUT,
    lateness: timedelta = SECOND,
    options: RunOptions = RUN_ONCE,
) -> DataFrame:
    """Track typing sessions, routing rows more than ``lateness`` behind their room's event time to ``late``.

    Lateness is evaluated in ``seq`` order, so the result does not depend on when the job runs. Returns the
    union of sessions and late rows, distinguished by the ``kind`` column.
    """
    tracker = SessionTracker(spark, output, timeout, lateness, by_arrival=True)
    run_per_backlog(
        filter_typing_events(_chat(spark, source, options)),
        tracker,
        f"{output}/checkpoint",
        options,
    )
    dfs = {
        "session": tracker.read().withColumnsRenamed(
            {"first_seq": "seq", "start_ns": "ts_ns"}
        ),
        "late": tracker.late.read(),
    }
    return merge_topics(dfs, "kind").select(
        "seq", "kind", *AUTHOR, "ts_ns", "end_ns", "drafts", "ended_by", "lag_ns"
    )


def learn_and_score_drafts(
    spark: SparkSession, source: str, scores: str, output: str
) -> DataFrame:
    """Train a sentiment model on scored messages, save it to ``model``, and write draft scores to ``drafts``."""
    chat = read_parquet(spark, source, CHAT_EVENTS)
    drafts = KeyedTable(spark, f"{output}/drafts", "seq")
    train_sentiment_model(chat, read_parquet(spark, scores, CHAT_SCORES)).save(
        spark, f"{output}/model"
    )
    model = from_probability(WordEvidenceModel.load(spark, f"{output}/model"))
    classified = classify_sentiment(
        chat.where(col("topic") == DRAFTS), "chat_message", model
    )
    drafts.replace(classified.select("seq", "room", "label", "score", "sentiment"))
    return drafts.read()
