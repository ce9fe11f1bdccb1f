"""Histories across batches and captures: rank trails, batch diffs,
institution identity, and capture freshness, repeats and changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize, work_dir
from .ordering import with_position


def _with_url(df: DataFrame) -> DataFrame:
    return df.where(F.col("university_url").isNotNull() & (F.col("university_url") != ""))


def rank_history(df: DataFrame) -> DataFrame:
    """Per institution URL: batches, first and last load time, best rank, the
    first and latest rank, the latest overall score and the rank change."""
    s = _with_url(df)
    newest = F.max_by(F.struct("rank_position", "overall_score"), F.struct("created_at", "id"))
    oldest = F.min_by(F.col("rank_position"), F.struct("created_at", "id"))
    out = s.groupBy("university_url").agg(
        F.countDistinct("scrape_batch_id").alias("batches"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.min("rank_position").alias("best_rank"),
        oldest.alias("first_rank"),
        newest.alias("_latest"),
    )
    return out.select(
        "university_url", "batches", "first_seen", "last_seen", "best_rank", "first_rank",
        F.col("_latest.rank_position").alias("latest_rank"),
        F.col("_latest.overall_score").alias("latest_overall"),
        (F.col("first_rank") - F.col("_latest.rank_position")).alias("rank_change"),
    )


def batch_diff(df: DataFrame, old_batch: str, new_batch: str) -> DataFrame:
    """Institutions added, dropped, moved or unchanged between two batches.

    Each side is reduced to one row per URL (the row with the least id) before
    a full outer join on the URL, so the join can never multiply rows."""
    s = _with_url(df)

    def side(batch: str, name: str) -> DataFrame:
        one = s.where(F.col("scrape_batch_id") == batch).groupBy("university_url").agg(
            F.min_by(F.col("rank_position"), F.col("id")).alias(name))
        return one.withColumn(f"_in_{name}", F.lit(True))

    old, new = side(old_batch, "old_rank"), side(new_batch, "new_rank")
    per = old.join(new, "university_url", "full_outer")
    old_p, new_p = F.col("_in_old_rank").isNotNull(), F.col("_in_new_rank").isNotNull()
    old_r, new_r = F.col("old_rank"), F.col("new_rank")
    status = (
        F.when(new_p & ~old_p, "added")
        .when(old_p & ~new_p, "dropped")
        .when(~old_r.eqNullSafe(new_r), "moved")
        .otherwise("same")
    )
    return per.select("university_url", status.alias("status"), old_r.alias("old_rank"), new_r.alias("new_rank"),
                      (old_r - new_r).alias("delta"))


def institution_identity(df: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Connected groups of rows linked by a shared URL or a shared (name, country)."""
    url_key = F.when(F.col("university_url").isNotNull() & (F.col("university_url") != ""),
                     F.concat(F.lit("u:"), F.col("university_url")))
    name_key = F.when(F.col("university_name").isNotNull() & F.col("country").isNotNull(),
                      F.concat(F.lit("n:"), F.to_json(F.array("university_name", "country"))))
    edges = df.select("id", F.explode(F.array(url_key, name_key)).alias("key")).where(F.col("key").isNotNull())
    labels = linked_groups(df.select("id"), edges, max_rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("institution_id"), "group_size")


def linked_groups(nodes: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``(id, label)``: groups of nodes ``id`` that share a key of ``edges``
    ``(id, key)``, taken transitively; the label is the group's least id.

    Nodes and keys form a bipartite graph; each node starts with its own id
    as label and labels flow node -> key -> node as minima until nothing changes;
    each round also replaces a label by the label of the node it names, so long
    chains of links settle in few rounds. Every round is two aggregates and
    three joins, none of which can fan out, and lineage is cut
    with ``checkpoint()`` so that long chains stay cheap to recover. Rounds
    run until no label moves; ``max_rounds`` only guards against a runaway
    job and raises rather than return unfinished groups.
    """
    work_dir(nodes.sparkSession)
    edges = edges.checkpoint()
    labels = nodes.select("id", F.col("id").alias("label"))
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"groups not settled after {max_rounds} rounds")
        key_min = edges.join(labels, "id").groupBy("key").agg(F.min("label").alias("label"))
        pulled = edges.join(key_min, "key").groupBy("id").agg(F.min("label").alias("pulled"))
        prop = labels.join(pulled, "id", "left").select(
            "id", F.least("label", F.coalesce("pulled", "label")).alias("label"), F.col("label").alias("_old")
        )
        # Shortcut: a label is itself a node id, so take that node's label too
        # (as of the last round, already materialised). Chains then shrink
        # geometrically instead of by one hop per round.
        hop = labels.select(F.col("id").alias("_lid"), F.col("label").alias("_hop"))
        jumped = F.least("label", F.coalesce("_hop", "label"))
        new = prop.join(hop, prop["label"] == hop["_lid"], "left").select(
            "id", jumped.alias("label"), (jumped < F.col("_old")).alias("_moved")
        ).checkpoint()
        moved = new.where("_moved").limit(1).count()
        labels = new.drop("_moved")
        if moved == 0:
            return labels


def capture_freshness(pages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per URL: captures, failed captures, first and last capture time and the
    whole days from the last capture to ``as_of``."""
    failed = F.col("html").isNull() | (F.col("html") == "")
    out = pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(failed).alias("failed"),
        F.min("captured_at").alias("first_at"),
        F.max("captured_at").alias("last_at"),
    )
    secs = F.unix_micros(F.lit(as_of).cast("timestamp_ntz").cast("timestamp")) - F.unix_micros(F.col("last_at").cast("timestamp"))
    return out.withColumn("age_days", F.floor(secs / F.lit(86_400_000_000)).cast("bigint"))


def _digest(c):
    """Content digest used to compare page bodies without moving them."""
    return F.when(c.isNotNull(), F.concat(F.sha2(c, 256), F.lit(":"), F.length(c).cast("string")))


def repeated_captures(pages: DataFrame) -> DataFrame:
    """Groups of captures of one URL with byte-identical content."""
    s = pages.where(F.col("html").isNotNull()).select("url", "page_id", "captured_at", _digest(F.col("html")).alias("_d"))
    out = s.groupBy("url", "_d").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("page_id").alias("keep_page_id"),
        F.sort_array(F.collect_list("page_id")).alias("page_ids"),
        F.min("captured_at").alias("first_at"),
        F.max("captured_at").alias("last_at"),
    )
    return out.where("copies > 1").drop("_d")


def capture_changes(pages: DataFrame) -> DataFrame:
    """For each capture after the first of its URL: the previous capture and
    whether the content changed. Captures are ordered by time then id; the
    previous one is found by an equi-join on ``(url, position - 1)``, so a URL
    captured very often is never gathered into one task."""
    s = pages.select("url", "page_id", "captured_at", _digest(F.col("html")).alias("_d"))
    # Digests are stored first: numbering samples its input, and would read all HTML again.
    pos = with_position(materialize(s), ["url"], ["captured_at", "page_id"], "_pos")
    prev = pos.select("url", (F.col("_pos") + 1).alias("_pos"), F.col("page_id").alias("prev_page_id"),
                      F.col("captured_at").alias("_prev_at"), F.col("_d").alias("_prev_d"))
    j = pos.join(prev, on=["url", "_pos"], how="inner")
    gap = F.floor((F.unix_micros(F.col("captured_at").cast("timestamp")) - F.unix_micros(F.col("_prev_at").cast("timestamp"))) / 1_000_000)
    return j.select("page_id", "url", "prev_page_id", (~F.col("_d").eqNullSafe(F.col("_prev_d"))).alias("changed"),
                    gap.cast("bigint").alias("gap_seconds"))


def _map_changes(cur, prev):
    """(added keys, removed keys, keys whose value changed), each sorted."""
    kc, kp = F.map_keys(cur), F.map_keys(prev)
    changed = F.filter(F.array_intersect(kc, kp),
                       lambda k: ~F.element_at(cur, k).eqNullSafe(F.element_at(prev, k)))
    return F.array_sort(F.array_except(kc, kp)), F.array_sort(F.array_except(kp, kc)), F.array_sort(changed)


def profile_drift(records: DataFrame) -> DataFrame:
    """For each successful profile capture after the first of its URL: what
    changed since the previous successful capture of that URL.

    ``records`` are extracted profile records (``page_id``, ``url``,
    ``captured_at``, ``name``, ``ranking_data``, ``key_stats``, ``error``).
    Captures are ordered by time, then page id; the previous one is found by
    an equi-join on ``(url, position - 1)``, so a URL captured very often is
    spread over many tasks rather than gathered into one window.
    """
    ok = records.where(F.col("error").isNull()).select(
        "page_id", "url", "captured_at", "name",
        F.coalesce("ranking_data", F.create_map().cast("map<string,string>")).alias("m"),
        F.coalesce("key_stats", F.create_map().cast("map<string,string>")).alias("k"),
    )
    # Numbering samples its input before reading it: extract the records once.
    work_dir(records.sparkSession)
    pos = with_position(ok.checkpoint(), ["url"], ["captured_at", "page_id"], "_pos")
    prev = pos.select("url", (F.col("_pos") + 1).alias("_pos"), F.col("page_id").alias("prev_page_id"),
                      F.col("name").alias("_pname"), F.col("m").alias("_pm"), F.col("k").alias("_pk"))
    j = pos.join(prev, ["url", "_pos"], "inner")
    m_added, m_removed, m_changed = _map_changes(F.col("m"), F.col("_pm"))
    s_added, s_removed, s_changed = _map_changes(F.col("k"), F.col("_pk"))
    stats = F.array_sort(F.array_distinct(F.concat(s_added, s_removed, s_changed)))
    out = j.select(
        "page_id", "url", "prev_page_id",
        (~F.col("name").eqNullSafe(F.col("_pname"))).alias("name_changed"),
        m_added.alias("metrics_added"), m_removed.alias("metrics_removed"), m_changed.alias("metrics_changed"),
        stats.alias("stats_changed"),
    )
    return out.withColumn(
        "changed",
        F.col("name_changed") | (F.size("metrics_added") + F.size("metrics_removed") + F.size("metrics_changed")
                                 + F.size("stats_changed") > 0),
    )
