"""Daily jobs: rating refresh and recommendation refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators.facts import film_views
from ..operators.ratings import apply_ratings, title_rating
from ..operators.recommend import recommend
from ..session import brief_shuffles
from ..sources.schemas import SCHEMAS
from ..sources.snapshots import Warehouse, new_run_id
from ..sources.tables import Tables


def rating_refresh(t: Tables, warehouse: Warehouse) -> DataFrame:
    """Recompute film ratings and publish a new catalog snapshot with them.

    Returns (film_id, rating) of the written catalog; the previous catalog
    stays readable until the new one is published.
    """
    ratings = title_rating(t.films, t.reviews)
    written = warehouse.commit({"films": apply_ratings(t.films, ratings)})
    return written["films"].select("film_id", "rating")


def recommendation_refresh(t: Tables, warehouse: Warehouse) -> DataFrame:
    """Recompute every account's recommendations and replace the stored table."""
    with brief_shuffles(t.spark):
        recs = recommend(t.accounts, film_views(t.playbacks, t.sessions, t.media_files), t.films)
        return warehouse.commit({"recommendations": recs})["recommendations"]


def daily_refresh(t: Tables, warehouse: Warehouse) -> DataFrame:
    """Refresh ratings, then recommend on the ratings written in the same run.

    Both snapshots are published together in one manifest.
    """
    with brief_shuffles(t.spark):
        run_id = new_run_id()
        ratings = title_rating(t.films, t.reviews)
        films_path = warehouse.stage(run_id, "films", apply_ratings(t.films, ratings))
        new_films = t.spark.read.schema(SCHEMAS["films"]).parquet(films_path)
        views = film_views(t.playbacks, t.sessions, t.media_files)
        recs_path = warehouse.stage(run_id, "recommendations", recommend(t.accounts, views, new_films))
        warehouse.publish(run_id, {"films": films_path, "recommendations": recs_path})
    return t.spark.read.parquet(recs_path)
