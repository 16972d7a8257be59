"""The operators of this package applied to the tables of a folder, one function for each job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm import chat, conversation_trie, decontamination, hard_negatives, licenses, near_duplicates, packing, personal_data, quality_model, quality_rules, secret_scan, similarity_join, token_files, tokens
from panelwright.llm.scanning import span_text
from panelwright.llm.storage import stored
from panelwright.session import scratch_path
from panelwright.sources.tables import read_table


def count_kind(kind: str) -> F.Column:
    """How many of `spans` are of one kind."""
    return F.expr(f"cast(size(filter(spans, x -> x.kind = '{kind}')) as bigint)").alias(f"n_{kind}")


def of_kinds(kinds: list[str]) -> F.Column:
    """A digest of the spans of `kinds`, in their order."""
    listed = ", ".join(f"'{x}'" for x in kinds)
    return F.sha2(span_text(f"filter(spans, x -> x.kind in ({listed}))"), 256).alias("base_sha256")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and the verdict to keep or reject, for every document."""
    return quality_rules.judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in every document, with counts by kind."""
    kinds = ["email", "ip", "card", "phone"]
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", *map(count_kind, kinds), of_kinds(kinds), span_text("spans").alias("spans"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum of each."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokens.default_vocabulary())
    return token_files.token_digests(token_files.read_token_files(spark, path))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokens.default_vocabulary())


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of two words."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), shingle_size=2)


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """The documents connected by links between texts that share four fifths of their five-word shingles."""
    return similarity_join.similarity_join(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in every document, with counts by kind."""
    kinds = ["assign", "access", "hex"]
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", *map(count_kind, kinds), of_kinds(kinds), span_text("spans").alias("spans"))


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how alike they are."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of every document; the score tells how firm the best evidence is."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents"))
    return found.selectExpr(
        "doc_id",
        "n_words",
        "cast(size(places) as bigint) as n_base",
        "cast(array_min(transform(places, x -> x.place)) as bigint) as first_word",
        "cast(array_max(transform(places, x -> x.place)) as bigint) as last_word",
        "array_join(array_sort(array_distinct(transform(places, x -> x.label))), ',') as base_labels",
        "array_join(array_sort(array_distinct(transform(concat(places.label, found.label), x -> x))), ',') as labels",
        "case when exists(found, x -> x.priority = 1) then 1.0D when exists(found, x -> x.priority = 2) then 0.8D when size(found) + size(places) > 0 then 0.5D else 0.0D end as score",
    )


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document by the trained quality classifier."""
    return quality_model.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def formatted_threads(conversations: DataFrame) -> DataFrame:
    """Each conversation (conv_id, turn, role, text) as one chat text, with digests of what it holds.

    A turn answers the one before it, so each conversation is a tree with one branch.
    """
    placed = conversations.selectExpr("conv_id as tree", "role", "text", "row_number() over (partition by conv_id order by turn, role, text) as place")
    messages = placed.selectExpr("tree", "concat(tree, ':', place) as id", "if(place > 1, concat(tree, ':', place - 1), null) as parent", "role", "text", "0.0D as score")
    chats = chat.read_chats(chat.format_chats(stored(messages, "messages")))
    return chats.selectExpr(
        "tree as conv_id",
        "cast(size(turns) as bigint) as n_turns",
        "sha2(array_join(transform(turns, x -> concat(x.role, '\\n', x.text, '\\n')), ''), 256) as turns_sha256",
        "cast(length(learned) as bigint) as loss_chars",
        "sha2(learned, 256) as loss_sha256",
        "formatted_chars",
    )


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, with a digest of the ids of those that end there.

    Ids are joined in ranges first, so that no group of more than 65,536 of them is sorted at once.
    """
    nodes, ends = conversation_trie.prefix_trie(turns, conversations)
    ranges = ends.groupBy("node", F.expr("conv_id div 65536").alias("range")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    digests = ranges.groupBy("node").agg(F.expr("sha2(array_join(transform(sort_array(collect_list(struct(range, ids))), x -> x.ids), ','), 256)").alias("ends_sha256"))
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector."""
    return hard_negatives.hard_negatives(vectors, F.expr("vec_id % 100 = 0"))
