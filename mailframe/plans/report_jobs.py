"""Report, prompt and model-backed jobs over chat requests, the mail index and mailboxes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.operators import chunks, models, reports, retrieval, search
from mailframe.operators.chunks import CHUNK_TOKENS, Tokenizer, token_chunks
from mailframe.operators.ingest import bronze_from_topic
from mailframe.operators.models import Embedder, Generator, SentimentModel
from mailframe.plans.chat_jobs import _inputs
from mailframe.plans.common import as_of_column, tables

# Body characters of the selected mail put into a reply-draft prompt.
DRAFT_BODY_CHARS = 800


def _intent_hits(spark, root):
    """The hits of all requests, computed once, as reports use them several times."""
    requests, index = _inputs(spark, root)
    return retrieval.chat_intent_retrieval(requests, index).checkpoint(), index


def escalating_senders(spark: SparkSession, root: str) -> DataFrame:
    hits, _ = _intent_hits(spark, root)
    return reports.escalating_senders(hits)


def keyword_alerts(spark: SparkSession, root: str) -> DataFrame:
    hits, _ = _intent_hits(spark, root)
    return reports.keyword_alerts(hits)


def smart_suggestions(spark: SparkSession, root: str) -> DataFrame:
    hits, index = _intent_hits(spark, root)
    return reports.smart_suggestions(hits, index)


def followup_questions(spark: SparkSession, root: str) -> DataFrame:
    requests, index = _inputs(spark, root)
    return reports.followup_questions(requests, retrieval.chat_intent_retrieval(requests, index).checkpoint(), index)


def context_blocks(spark: SparkSession, root: str) -> DataFrame:
    requests, index = _inputs(spark, root)
    return reports.context_blocks(retrieval.chat_retrieval(requests, index), index)


def annotated_context(spark: SparkSession, root: str, with_sentiment: bool = False, model: SentimentModel | None = None) -> DataFrame:
    hits, index = _intent_hits(spark, root)
    sentiments = None
    if with_sentiment:
        wanted = index.join(hits.select("email_id").distinct(), "email_id", "left_semi")
        sentiments = reports.sentiment_enrich(wanted, model)
    return reports.annotated_context(hits, index, sentiments)


def conversation_history(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return reports.conversation_history(t.chat_requests, t.chat_history)


def _retrieved(spark, root):
    """The hits of requests that get a few, the requests that get all matching mail, and the index."""
    requests, index = _inputs(spark, root)
    return retrieval.chat_retrieval(requests, index, retrieval.LIMITED), requests.where(~F.col("strategy").isin(retrieval.LIMITED)), index


def chat_context_prompts(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    hits, filtering, index = _retrieved(spark, root)
    return reports.chat_context_prompts(t.chat_requests, t.chat_history, hits, index, filtering)


def important_digest(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return reports.important_digest(t.chat_requests, t.mail_index)


def _period_hits(spark, root):
    requests, index = _inputs(spark, root)
    return requests, search.period_search(requests, index).checkpoint(), index


def top_senders_period(spark: SparkSession, root: str) -> DataFrame:
    _, hits, _ = _period_hits(spark, root)
    return reports.top_senders_period(hits)


def action_required(spark: SparkSession, root: str) -> DataFrame:
    _, hits, index = _period_hits(spark, root)
    return reports.action_required(hits, index)


def sentiment_mix(spark: SparkSession, root: str, model: SentimentModel | None = None) -> DataFrame:
    _, hits, index = _period_hits(spark, root)
    return reports.sentiment_mix(hits, index, model)


def period_statistics_report(spark: SparkSession, root: str, model: SentimentModel | None = None) -> DataFrame:
    requests, hits, index = _period_hits(spark, root)
    return reports.period_statistics_report(requests, hits, index, model)


def morning_briefing(spark: SparkSession, root: str, as_of=None, model: SentimentModel | None = None) -> DataFrame:
    t = tables(spark, root)
    return reports.morning_briefing(t.mailboxes, t.mail_index, as_of_column(as_of), model)


def sentiment_enrich(spark: SparkSession, root: str, model: SentimentModel | None = None) -> DataFrame:
    return reports.sentiment_enrich(tables(spark, root).mail_index, model)


def embed_fields(spark: SparkSession, root: str, model: Embedder | None = None) -> DataFrame:
    """Vectors for each new mail's subject and body and each request's question.

    New mail is bronze mail not yet in the index; empty mail text is embedded as one space.
    """
    t = tables(spark, root)
    mail = bronze_from_topic(t.mail_stream, processed_at=as_of_column()).where(F.col("id").isNotNull())
    new = mail.join(t.mail_index.select(F.col("email_id").alias("id")), "id", "left_anti")

    def text(source: str, field: str, value) -> Column:
        return F.struct(F.lit(source).alias("source"), "id", F.lit(field).alias("field"), value.alias("text"))

    def spaced(column: str) -> Column:
        return F.when(F.coalesce(F.col(column), F.lit("")) == "", F.lit(" ")).otherwise(F.col(column))

    fields = F.explode(F.array(*(text("mail", name, spaced(name)) for name in ("subject", "body")))).alias("of")
    questions = t.chat_requests.select(F.col("request_id").cast("string").alias("id"), "message")
    texts = new.select(fields).select("of.*").unionByName(questions.select(text("request", "question", F.coalesce("message", F.lit(""))).alias("of")).select("of.*"))
    return texts.select("source", "id", "field", models.embed_column(F.col("text"), model).alias("embedding"))


def body_chunks(spark: SparkSession, root: str, tokenizer: Tokenizer | None = None, chunk_tokens: int = CHUNK_TOKENS) -> DataFrame:
    """Every mail body in chunks of at most ``chunk_tokens`` tokens."""
    mail = bronze_from_topic(tables(spark, root).mail_stream, processed_at=as_of_column())
    return chunks.body_chunks(mail, tokenizer, chunk_tokens)


def embed_chunked(spark: SparkSession, root: str, model: Embedder | None = None, chunk_tokens: int = CHUNK_TOKENS, tokenizer: Tokenizer | None = None) -> DataFrame:
    """Body vectors as the unweighted mean of the vectors of 2,000-token chunks; empty text gives zeros."""
    mail = bronze_from_topic(tables(spark, root).mail_stream, processed_at=as_of_column()).where(F.col("id").isNotNull())
    cut = mail.select("id", token_chunks(F.col("body"), tokenizer, chunk_tokens)["text"].alias("chunks"))
    return cut.select("id", F.size("chunks").alias("n_chunks"), models.embed_chunked_column(F.col("chunks"), model).alias("embedding"))


def index_refresh(spark: SparkSession, root: str, model: Embedder | None = None, index_dir: str | None = None) -> DataFrame:
    """Append bronze mail not yet indexed to the index folder, with vectors from ``model``."""
    from mailframe.operators.index import new_index_rows
    from mailframe.session import scratch_path
    from mailframe.sources.lake import read_written

    t = tables(spark, root)
    index_dir = index_dir or scratch_path(spark, "index-appended")
    existing = t.mail_index.select("email_id").unionByName(read_written(spark, index_dir, "email_id string"))
    rows = new_index_rows(bronze_from_topic(t.mail_stream, processed_at=as_of_column()), t.mailboxes, existing)
    models.embed_mail(rows, model).write.mode("append").parquet(index_dir)
    return spark.read.parquet(index_dir)


def mail_summaries(spark: SparkSession, root: str, model: Generator | None = None) -> DataFrame:
    """A summary of each request's retrieved mail, or a no-results reply, from ``model``."""
    hits, filtering, index = _retrieved(spark, root)
    raw = tables(spark, root).chat_requests.select("request_id", "message")
    message = F.coalesce("message", F.lit(""))
    prompt = F.when(
        F.col("n_hits") > 0,
        F.concat(F.lit("Summarize these emails for the question: "), message, F.lit("\n\n"), F.col("context")),
    ).otherwise(F.concat(F.lit("No emails matched the question: "), message, F.lit(". Reply politely and suggest another search.")))
    prompts = reports.with_context(raw, hits, index, filtering).select("request_id", "n_hits", prompt.alias("prompt"))
    return models.generate_text(prompts, "prompt", model)


def chat_answer(spark: SparkSession, root: str, model: Generator | None = None) -> DataFrame:
    """A grounded answer per request from its prompt; errors stay in the output."""
    prompts = chat_context_prompts(spark, root).select("request_id", "n_hits", "sources", "prompt")
    return models.generate_text(prompts, "prompt", model)


def reply_drafts(spark: SparkSession, root: str, instruction: str | None = None, model: Generator | None = None) -> DataFrame:
    """A reply draft per selected mail from its first 800 body characters and an optional instruction."""
    t = tables(spark, root)
    requests, index = _inputs(spark, root)
    selected = retrieval.select_result(t.hit_selections, retrieval.chat_retrieval(requests, index))
    bodies = index.select("email_id", F.substring(F.coalesce("body", F.lit("")), 1, DRAFT_BODY_CHARS).alias("_body"))
    extra = F.lit(f"\nInstruction: {instruction}" if instruction else "")
    prompt = F.concat(
        F.lit("Draft a reply to this email.\nFrom: "), F.coalesce("sender", F.lit("Unknown")),
        F.lit("\nSubject: "), F.coalesce("subject", F.lit("")), F.lit("\n\n"), F.col("_body"), extra,
    )
    prompts = selected.join(bodies, "email_id", "left").select("selection_id", "email_id", prompt.alias("prompt"))
    return models.generate_text(prompts, "prompt", model).withColumnRenamed("response", "draft")
