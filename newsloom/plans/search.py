"""Vector search, recommendation and graph-network jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import embedding, graph, importance, link_graph, neighbours, similarity, textindex, topics
from newsloom.operators.versions import current_rows
from newsloom.sources.tables import output_dir, read_table, write_table


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine of every request vector against every stored article vector."""
    req, vec = _tables(spark, tables_dir, "request_vectors", "article_vectors")
    return similarity.score_pairs(req, similarity.candidate_vectors(vec))


def similarity_join(spark: SparkSession, tables_dir: str, threshold: float = 0.001) -> DataFrame:
    """Request-article pairs with cosine strictly above the threshold."""
    req, vec = _tables(spark, tables_dir, "request_vectors", "article_vectors")
    return similarity.similarity_join(req, similarity.candidate_vectors(vec), threshold)


def similarity_match_counts(spark: SparkSession, tables_dir: str, threshold: float = 0.001) -> DataFrame:
    """Per request, the number of articles above the similarity threshold."""
    req, vec = _tables(spark, tables_dir, "request_vectors", "article_vectors")
    return similarity.match_counts(req, similarity.candidate_vectors(vec), threshold)


def top_similar_ids(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Exact five highest-cosine article vectors per request."""
    req, vec = _tables(spark, tables_dir, "request_vectors", "article_vectors")
    return similarity.top_similar(req, similarity.candidate_vectors(vec, dedup=False), k)


def _recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    req, vec, art = _tables(spark, tables_dir, "request_vectors", "article_vectors", "articles")
    return similarity.recommend(req, vec, art)


def recommend_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most similar archived articles per request; also writes the JSON responses."""
    root = output_dir(spark, "recommend_articles")
    recs = write_table(_recommendations(spark, tables_dir), f"{root}/rows")
    similarity.recommendations_json(recs).write.mode("errorifexists").parquet(f"{root}/json")
    return recs


def recommendation_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the article a request was sent from is among its first one to five recommendations."""
    req, vec, art, origins = _tables(spark, tables_dir, "request_vectors", "article_vectors", "articles", "request_origins")
    return similarity.hit_rate(similarity.top_similar(req, similarity.candidate_vectors(vec, art, dedup=False)), origins)


def link_graph_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored graph network's 128 scores of every article with a vector, over the links between articles."""
    vec, links, weights = _tables(spark, tables_dir, "article_vectors", "article_links", "layer_weights")
    return link_graph.network_scores(similarity.candidate_vectors(vec), links, graph.load_weights(weights))


def skip_best_hit(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Recommendations without the top hit, ranks kept."""
    return similarity.skip_best(_recommendations(spark, tables_dir), n)


def recommendations_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the ranked recommendations as one JSON array."""
    return similarity.recommendations_json(_recommendations(spark, tables_dir))


def recommend_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, a readable text of the recommendations after the first."""
    return similarity.recommend_digest(_recommendations(spark, tables_dir))


def approx_nearest_articles(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Five nearest archived articles per request, screened in single precision."""
    req, vec, art = _tables(spark, tables_dir, "request_vectors", "article_vectors", "articles")
    return similarity.approx_top_similar(req, similarity.candidate_vectors(vec, art, dedup=False), k)


def article_neighbours(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Five most similar other archived articles of every archived article with a vector."""
    vec, art = _tables(spark, tables_dir, "article_vectors", "articles")
    return neighbours.nearest_others(similarity.candidate_vectors(vec, art), k)


def source_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean article vector of each publishing site."""
    vec, art = _tables(spark, tables_dir, "article_vectors", "articles")
    return similarity.source_centroids(vec, art)


def validate_article_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every stored vector id; writes the set-aside vectors and a clean table.

    ``set_aside`` holds the stored rows of every id whose status is not 'ok';
    ``clean`` holds one row per 'ok' id, ready for search without re-checking.
    """
    vec, art = _tables(spark, tables_dir, "article_vectors", "articles")
    root = output_dir(spark, "validate_article_vectors")
    status = write_table(similarity.validate_vectors(vec, art), f"{root}/status")
    bad = status.where(F.col("status") != "ok").select("article_id", "status")
    vec.join(bad, "article_id", "inner").write.mode("errorifexists").parquet(f"{root}/set_aside")
    ok = status.where(F.col("status") == "ok").select("article_id")
    (vec.join(ok, "article_id", "left_semi").dropDuplicates(["article_id"])
     .write.mode("errorifexists").parquet(f"{root}/clean"))
    return status


VALIDATE_ARTICLE_VECTORS_SQL = """
WITH v AS (SELECT article_id, count(*) AS copies, any_value(embedding) AS e FROM article_vectors GROUP BY article_id)
SELECT article_id, copies, CAST(len(e) AS INT) AS dim,
       CASE WHEN e IS NULL THEN 'missing' WHEN len(e) <> 768 THEN 'wrong_dim'
            WHEN list_bool_and([x = 0 for x in e]) THEN 'zero'
            WHEN article_id NOT IN (SELECT article_id FROM articles) THEN 'orphan' ELSE 'ok' END AS status
FROM v
"""


def query_graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node table of every request's star graph."""
    req, vec = _tables(spark, tables_dir, "request_vectors", "article_vectors")
    return graph.query_graph_nodes(req, similarity.candidate_vectors(vec))


def query_graph_edges(spark: SparkSession, tables_dir: str, threshold: float = 0.001) -> DataFrame:
    """Edge table of every request's star graph."""
    req, vec = _tables(spark, tables_dir, "request_vectors", "article_vectors")
    return graph.query_graph_edges(req, similarity.candidate_vectors(vec), threshold)


def dense_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The network's input projection (768 to 128) of every stored article vector."""
    vec, weights = _tables(spark, tables_dir, "article_vectors", "layer_weights")
    w = graph.load_weights(weights)
    return graph.dense_layer(similarity.candidate_vectors(vec), w["fc_embed.weight"], w["fc_embed.bias"][0])


def sage_mean_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First mean-aggregation layer over every request's star graph."""
    req, vec, weights = _tables(spark, tables_dir, "request_vectors", "article_vectors", "layer_weights")
    return graph.sage_mean_layer(req, similarity.candidate_vectors(vec), graph.load_weights(weights))


def attention_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-head attention layer over every request's star graph."""
    req, vec, weights = _tables(spark, tables_dir, "request_vectors", "article_vectors", "layer_weights")
    return graph.attention_layer(req, similarity.candidate_vectors(vec), graph.load_weights(weights))


def graph_network_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored graph network's 128 scores at each request node."""
    req, vec, weights = _tables(spark, tables_dir, "request_vectors", "article_vectors", "layer_weights")
    return graph.network_scores(req, similarity.candidate_vectors(vec), graph.load_weights(weights))


def embed_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled 768-wide vectors of every current article text and every request text.

    Uses the built-in hashing encoder; ``newsloom.operators.embedding.embed_text``
    takes any encoder factory with the same interface.
    """
    art, reqs = _tables(spark, tables_dir, "articles", "recommend_requests")
    docs = current_rows(art, ("content",)).select(F.lit("article").alias("kind"), F.col("article_id").alias("id"),
                                                  F.col("content").alias("text"))
    asks = reqs.select(F.lit("request").alias("kind"), F.col("request_id").alias("id"), "text")
    texts = docs.unionByName(asks).select(F.concat_ws(":", "kind", F.col("id").cast("string")).alias("key"), "text")
    vecs = embedding.embed_text(texts, "key", "text")
    parts = F.split("key", ":", 2)
    return vecs.select(parts[0].alias("kind"), parts[1].cast("bigint").alias("id"), "embedding")


def mean_pool_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request texts pooled from per-token vectors, padding included and masked."""
    reqs = read_table(spark, tables_dir, "recommend_requests")
    tokens = embedding.token_vectors(reqs, "request_id", "text")
    full = embedding.mean_pool(tokens, "request_id").withColumn("masked", F.lit(False))
    masked = embedding.mean_pool(tokens, "request_id", masked=True).withColumn("masked", F.lit(True))
    return full.unionByName(masked).select("request_id", "masked", "n_positions", "vector")


def recommend_from_text(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Encode each request text, then return its five nearest archived articles.

    Vectors of different encoders can't be compared, so the articles that have a
    stored vector are encoded anew, with the encoder of the requests.
    """
    reqs, vec, art = _tables(spark, tables_dir, "recommend_requests", "article_vectors", "articles")
    encoded = embedding.embed_text(reqs.where(F.col("text").isNotNull()), "request_id", "text")
    known = art.join(similarity.candidate_vectors(vec, dedup=False), "article_id", "left_semi")
    docs = embedding.embed_text(current_rows(known, ("content",)), "article_id", "content")
    return similarity.attach_articles(similarity.top_similar(encoded, docs, k), art)


def search_articles_by_text(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five archived articles that best match each request's text by shared words, vectors or not."""
    requests, articles, lexicon = _tables(spark, tables_dir, "recommend_requests", "articles", "seg_lexicon")
    index = textindex.build_index(current_rows(articles, ("title", "content")), lexicon, output_dir(spark, "text_index"))
    hits = write_table(textindex.search_index(index, requests, lexicon, k), output_dir(spark, "text_hits"))
    # Only the versions of articles found are compared for their current title.
    found = articles.join(hits.select("article_id").distinct(), "article_id", "left_semi")
    return (hits.join(current_rows(found, ("title",)), "article_id")
            .select("request_id", "rank", "article_id", "score", "title"))


def article_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly related-reading links lead to each archived article, to order front pages and search results."""
    articles, links = _tables(spark, tables_dir, "articles", "article_links")
    return importance.article_importance(articles, links)


def article_topics(spark: SparkSession, tables_dir: str, n_topics: int = 128) -> DataFrame:
    """The topic of every archived article with a vector; also writes each topic's size and title words."""
    vectors, articles, lexicon = _tables(spark, tables_dir, "article_vectors", "articles", "seg_lexicon")
    root = output_dir(spark, "article_topics")
    known = similarity.candidate_vectors(vectors.where(F.exists("embedding", lambda x: x != 0)), articles)
    grouped = write_table(topics.group_by_direction(write_table(known, f"{root}/vectors"), n_topics), f"{root}/rows")
    titles = current_rows(articles.join(grouped.select("article_id"), "article_id", "left_semi"), ("title",))
    topics.topic_table(grouped, titles, lexicon).write.mode("errorifexists").parquet(f"{root}/topics")
    return grouped
