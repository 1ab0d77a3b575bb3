"""Sync tables with the web application's document database."""

from __future__ import annotations

import logging

from pyspark.sql.functions import col, md5, struct, to_json

from reelrank.functions.ratings import RATING_KEY_COLUMNS, RATING_FIELDS
from reelrank.jobs.load import load_ratings
from reelrank.sources.documents import CONTAINERS, Destination
from reelrank.sources.scratch import materialize, scratch_scope
from reelrank.sources.versions import make_step_tag
from reelrank.store import Store

logger = logging.getLogger(__name__)


def pull_ratings(store: Store, database: Destination, now: int) -> int:
    """Upsert the database's ratings into the store and return the invalid row count.

    A document with no timestamp is assigned ``now`` (epoch seconds), or skipped if the store
    already has that rating.
    """
    with scratch_scope(store.spark):
        documents = materialize(
            database.read(store.spark, CONTAINERS["ratings"]), "documents"
        )
        imputed_df = (
            documents.filter("rated_at IS NULL")
            .join(store.ratings.read(), [*RATING_KEY_COLUMNS, "rating"], "left_anti")
            .fillna({"rated_at": now})
        )
        ratings = documents.filter("rated_at IS NOT NULL").unionByName(imputed_df)
        return load_ratings(store, ratings.select(RATING_FIELDS))


def push_run(store: Store, database: Destination, run_id: str) -> int:
    """Upsert only the rows written by a run, without reading the database; return the row count.

    Rows are sent with their current values, so replaying an old run never reverts a newer one.
    """
    sent_count = 0
    for name, container in CONTAINERS.items():
        run_df = store.tables()[name].written_in(run_id)
        if run_df is None:
            continue
        if "run_id" in run_df.columns:
            # Exclude unchanged prediction lists that a full refresh carried over.
            run_df = run_df.filter(col("run_id").startswith(make_step_tag(run_id, "")))
        database.upsert(container, run_df)
        sent_count += run_df.count()
    logger.info("Sent %d documents of run %s", sent_count, run_id)
    return sent_count


def push_table(store: Store, database: Destination, table_name: str) -> int:
    """Upsert a table's new and changed rows into the database and return the row count.

    Database writes cost far more than reads, so source and target are compared by digest first.
    This also lets an interrupted push resume where it stopped.
    """
    container = CONTAINERS[table_name]
    target_df = database.read(store.spark, container)
    source_df = store.tables()[table_name].read().to(target_df.schema)
    digest = md5(to_json(struct(*source_df.columns))).alias("digest")
    with scratch_scope(store.spark):
        changed_df = source_df.select("id", digest).subtract(
            target_df.select("id", digest)
        )
        changed_ids = materialize(changed_df.select("id"), "outdated")
        database.upsert(container, source_df.join(changed_ids, "id", "semi"))
        sent_count = changed_ids.count()
    logger.info("Sent %d documents to %s", sent_count, container.name)
    return sent_count
