"""Favorites and personal recommendations.

Scoring every (user, film) pair grows as users x films.  ``recommend``
generates a small exact set of candidates instead:

* First only genres and ratings count.  Users with the same top genres share one
  ranking of the catalog, as deep as the longest history among them asks for.
  Each user's first five unseen films of it are candidates, and the points of the
  fifth are a ``floor``: a film below it cannot be in the top five.
* Other films need favorite actors or directors to reach the floor.  A film's
  favorite items are followed in their sort order until the set so far occurs in
  few films (``FEW_FILMS``).  Those are all scored, and kept from the floor on.
* Where even the whole set is common, its films are listed by rating for every
  genre subset.  A user reads the first ``5 + seen`` films of a list, as far as
  they reach the floor; ``seen`` is the number of films the user has played.

A film beyond such a prefix is preceded by at least five unseen films that score
at least as much and win the id tie-break.  Lists are stored in blocks, so that a
user asks for few rows, and user rows are only sent where the floor can be reached.
List positions are computed per (list, rating points) with offsets from the counts
of higher points, so no window spans a whole list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import rating_points
from ..session import checkpoint_root
from .charts import top_k

# Points for a film genre equal to the user's first, second and third genre,
# for a favorite director, for each favorite actor, and per rating unit.
GENRE_POINTS = (100, 85, 70)
DIRECTOR_POINTS = 35
ACTOR_POINTS = 25

TOP_GENRES = 3
TOP_DIRECTORS = 3
TOP_ACTORS = 5

# A set of favorite items in at most this many films has no ranked lists; all its films are scored.
FEW_FILMS = 100

# So many sets of favorite items at most are sent to every task, to tell users and films by them without a shuffle.
FEW_SETS = 50_000

# Films in a block of a ranked list.
BLOCK = 32


def user_film_plays(facts: DataFrame) -> DataFrame:
    """Playbacks per (user, film) - the pre-aggregated input of every favorite."""
    return facts.groupBy("user_id", "film_id").agg(F.count(F.lit(1)).alias("plays"))


def all_favorites(plays: DataFrame, films: DataFrame) -> DataFrame:
    """Every user's top genres, actors and directors in one aggregation and one ranking.

    The played films are brought together by user and only then exploded into
    tagged items (distinct genres, distinct cast ids and the director), so that
    the items of a film are not shuffled one by one; play counts are summed per
    (user, item), and one window per (user, kind) ranks them.
    Columns: user_id, kind ('genre', 'actor', 'director'), genre, item_id, plays, rank.
    """
    item = "struct<kind:string,genre:string,item_id:bigint>"
    tagged = F.concat(
        F.transform(F.array_distinct(F.coalesce("genres", F.array().cast("array<string>"))),
                    lambda g: F.struct(F.lit("genre").alias("kind"), g.alias("genre"),
                                       F.lit(None).cast("bigint").alias("item_id"))),
        F.transform(F.array_distinct(F.coalesce("cast_ids", F.array().cast("array<bigint>"))),
                    lambda a: F.struct(F.lit("actor").alias("kind"), F.lit(None).cast("string").alias("genre"),
                                       a.alias("item_id"))),
        F.when(F.col("director_id").isNotNull(),
               F.array(F.struct(F.lit("director").alias("kind"), F.lit(None).cast("string").alias("genre"),
                                F.col("director_id").alias("item_id"))))
        .otherwise(F.array().cast(f"array<{item}>")),
    )
    # A merge join leaves the plays of a film side by side, so that its repeated items take little room in the next shuffle.
    items = films.select("film_id", "genres", "cast_ids", "director_id").hint("merge")
    played = plays.join(items, "film_id").drop("film_id")
    counted = (
        played.repartition("user_id")
        .select("user_id", "plays", F.explode(tagged).alias("it"))
        .groupBy("user_id", "it")
        .agg(F.sum("plays").alias("plays"))
        .select("user_id", "it.kind", "it.genre", "it.item_id", "plays")
    )
    deepest = max(TOP_GENRES, TOP_ACTORS, TOP_DIRECTORS)
    ranked = top_k(counted, ["user_id", "kind"], [F.desc("plays"), F.asc("genre"), F.asc("item_id")], deepest, "rank")
    limit = (
        F.when(F.col("kind") == "genre", TOP_GENRES)
        .when(F.col("kind") == "actor", TOP_ACTORS)
        .otherwise(TOP_DIRECTORS)
    )
    return ranked.where(F.col("rank") <= limit).withColumn("rank", F.col("rank").cast("int"))


def favorite_genres(plays: DataFrame, films: DataFrame, favorites: DataFrame | None = None) -> DataFrame:
    """Each user's top three genres; each distinct genre of a film counts its playbacks once.

    ``plays`` is ``user_film_plays`` of the playback facts; ``favorites`` an
    already computed ``all_favorites``.  Columns: user_id, genre, plays, rank.
    """
    fav = all_favorites(plays, films) if favorites is None else favorites
    return fav.where(F.col("kind") == "genre").select("user_id", "genre", "plays", "rank")


def favorite_actors(plays: DataFrame, films: DataFrame, favorites: DataFrame | None = None) -> DataFrame:
    """Each user's top five actors (distinct cast ids of each played film).  Columns: user_id, actor_id, plays, rank."""
    fav = all_favorites(plays, films) if favorites is None else favorites
    return fav.where(F.col("kind") == "actor").select("user_id", F.col("item_id").alias("actor_id"), "plays", "rank")


def favorite_directors(plays: DataFrame, films: DataFrame, favorites: DataFrame | None = None) -> DataFrame:
    """Each user's top three directors.  Columns: user_id, director_id, plays, rank."""
    fav = all_favorites(plays, films) if favorites is None else favorites
    return fav.where(F.col("kind") == "director").select(
        "user_id", F.col("item_id").alias("director_id"), "plays", "rank"
    )


# Genre subsets of size 0..3 of a sorted, distinct genre array ``g``, as SQL.
_SUBSETS_SQL = """concat(
  array(cast(array() as array<string>)),
  transform({g}, x -> array(x)),
  IF(size({g}) >= 2,
     flatten(transform(sequence(0, size({g}) - 2), i ->
       transform(sequence(i + 1, size({g}) - 1), j -> array({g}[i], {g}[j])))),
     cast(array() as array<array<string>>)),
  IF(size({g}) >= 3,
     flatten(transform(sequence(0, size({g}) - 3), i ->
       flatten(transform(sequence(i + 1, size({g}) - 2), j ->
         transform(sequence(j + 1, size({g}) - 1), k -> array({g}[i], {g}[j], {g}[k])))))),
     cast(array() as array<array<string>>)))"""


def genre_subsets(sorted_genres: str) -> Column:
    """All subsets with at most three genres of a sorted distinct genre array column."""
    return F.expr(_SUBSETS_SQL.format(g=sorted_genres))


def candidate_films(films: DataFrame) -> DataFrame:
    """Films that can be recommended (at least one genre) with their scoring attributes."""
    return films.where(F.size("genres") > 0).select(
        "film_id",
        F.array_sort(F.array_distinct("genres")).alias("f_genres"),
        "director_id",
        F.array_distinct(F.coalesce("cast_ids", F.array().cast("array<bigint>"))).alias("f_cast"),
        rating_points("rating").alias("rp"),
    )


def ranked_lists(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Position of every film in its lists, ordered by rating points (descending) then id.

    ``rows`` holds (keys..., rp, film_id).  position = films of the list with
    more rating points + films of the same points with a smaller id + 1.
    The rows are range-partitioned and sorted by (list, points, id), so a
    (list, points) group holding a large share of the catalog is split by id
    across many partitions.  Inside a partition a row's rank in its group is
    its row id minus the group's first row id there (ids follow the sorted
    order); the counts of the earlier partitions of the same group and of
    the groups with more points are added from small count tables.  No
    window or task ever holds a whole group.
    Returns (lists, sizes): (keys..., position, film_id) and (keys..., _size).
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*keys, F.desc("rp"), F.asc("film_id")]
    split = (
        rows.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # The ids hold for one run of the partitioning only, and both the counts and the join below use them.
    checkpoint_root(rows.sparkSession)
    split = split.checkpoint()
    per_part = split.groupBy(*keys, "rp", "_pid").agg(
        F.count(F.lit(1)).alias("_np"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy(*keys, "rp").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_poff", F.coalesce(F.sum("_np").over(earlier), F.lit(0)))
    per_points = per_part.groupBy(*keys, "rp").agg(F.sum("_np").alias("_n"))
    higher = Window.partitionBy(*keys).orderBy(F.desc("rp")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_points.select(*keys, "rp", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_off"))
    sizes = per_points.groupBy(*keys).agg(F.sum("_n").alias("_size"))
    starts = per_part.join(offsets, [*keys, "rp"]).select(
        *keys, "rp", "_pid", "_first", (F.col("_off") + F.col("_poff")).alias("_before")
    )
    lists = split.join(starts, [*keys, "rp", "_pid"]).select(
        *keys,
        (F.col("_before") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("long").alias("position"),
        "film_id",
    )
    return lists, sizes


ITEM = "struct<kind:string,id:bigint>"


NO_ITEMS = f"cast(array() as array<{ITEM}>)"


def sorted_items(actors: Column, directors: Column) -> Column:
    """Actors, then directors, as one array of (kind, id)."""
    def tagged(kind: str, ids: Column) -> Column:
        return F.transform(ids, lambda i: F.struct(F.lit(kind).alias("kind"), i.alias("id")))

    return F.array_sort(F.concat(tagged("actor", actors), tagged("director", directors)))


def larger_sets(rows: DataFrame, items: Column) -> DataFrame:
    """``rows`` with their item set ``M`` enlarged by each of their ``items`` that sorts after it.

    A film has one director and directors sort last, so a director ends a set.
    """
    last = F.get("M", F.size("M") - 1)
    later = F.filter(items, lambda i: (F.size("M") == 0) | ((last["kind"] == "actor") & (i > last)))
    return rows.withColumn("M", F.explode(F.transform(later, lambda i: F.concat("M", F.array(i)))))


def by_hash(rows: DataFrame, *sets: str) -> DataFrame:
    """``rows`` with one number, ``key``, in place of their ``sets``, which take much room in a shuffle.

    Different sets with the same number would only add candidates, and every candidate is scored in full.
    """
    return rows.withColumn("key", F.xxhash64(*sets)).drop(*sets)


def user_preferences(users: DataFrame, genres: DataFrame, directors: DataFrame, actors: DataFrame) -> DataFrame:
    """One row per user: top-genre points map, sorted top genres, favorite directors and actors."""
    pts = F.element_at(F.array(*[F.lit(p) for p in GENRE_POINTS]), F.col("rank"))
    g = genres.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("genre", pts.alias("p")))).alias("genre_points"),
        F.array_sort(F.collect_list("genre")).alias("top_genres"),
    )
    d = directors.groupBy("user_id").agg(F.collect_list("director_id").alias("fav_directors"))
    a = actors.groupBy("user_id").agg(F.collect_list("actor_id").alias("fav_actors"))
    return (
        users.join(g, "user_id", "left")
        .join(d, "user_id", "left")
        .join(a, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("genre_points", F.create_map().cast("map<string,int>")).alias("genre_points"),
            F.coalesce("top_genres", F.array().cast("array<string>")).alias("top_genres"),
            F.coalesce("fav_directors", F.array().cast("array<bigint>")).alias("fav_directors"),
            F.coalesce("fav_actors", F.array().cast("array<bigint>")).alias("fav_actors"),
        )
    )


def genre_points_column() -> Column:
    """Points of a film's distinct genres for the user's top genres."""
    return F.aggregate(
        "f_genres", F.lit(0), lambda acc, g: acc + F.coalesce(F.element_at("genre_points", g), F.lit(0))
    )


def with_floor(prefs: DataFrame, seen: DataFrame, cands: DataFrame, k: int) -> DataFrame:
    """``prefs`` with each user's ``first`` ``k`` unseen films by genres and rating, and the points of the last one.

    ``floor`` is null if there are fewer; ``first`` then holds all unseen films.
    ``reach`` is the number of films of a list among which ``k`` are unseen.
    """
    history = seen.groupBy("user_id").agg(F.collect_set("film_id").alias("seen"))
    users = prefs.join(history, "user_id", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<bigint>")))
    users = users.withColumn("reach", F.size("seen") + k).withColumn("taste", F.array_sort(F.map_entries("genre_points")))
    # Few depths, so that users share rankings.
    users = users.withColumn("depth", F.pow(F.lit(2), F.ceil(F.log2("reach"))).cast("int"))

    lists, sizes = ranked_lists(cands.select("film_id", "rp", F.explode(genre_subsets("f_genres")).alias("S")), ["S"])
    asked = users.select("taste", "depth").distinct().withColumn("top_genres", F.expr("transform(taste, t -> t.key)"))
    asked = asked.select("taste", "depth", F.explode(genre_subsets("top_genres")).alias("S")).join(sizes, "S")
    asked = asked.withColumn("position", F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.col("depth").cast("long"), "_size"))))
    offered = asked.join(lists, ["S", "position"]).select("taste", "depth", "film_id").distinct()
    offered = offered.join(cands.select("film_id", "f_genres", "rp"), "film_id").withColumn("genre_points", F.map_from_entries("taste"))
    best = F.array_sort(F.collect_list(F.struct((-genre_points_column() - F.col("rp")).alias("below"), "film_id")))
    offers = offered.groupBy("taste", "depth").agg(best.alias("offers"))

    users = users.join(offers, ["taste", "depth"], "left").withColumn("offers", F.slice("offers", F.lit(1), F.col("depth")))
    # Unfolding a single array keeps Spark from working it out again for every offer below.
    users = users.withColumn("first", F.explode(F.array(F.slice(F.array_except("offers.film_id", "seen"), 1, k))))
    last = F.filter("offers", lambda o: o["film_id"] == F.get("first", F.lit(k - 1)))
    return users.select(*prefs.columns, "reach", "first", (-F.get(last, F.lit(0))["below"]).alias("floor"))


def candidate_pairs(prefs: DataFrame, seen: DataFrame, cands: DataFrame, k: int) -> DataFrame:
    """Distinct (user_id, film_id) pairs, among them the best ``k`` unseen films of every user.

    ``prefs`` are ``user_preferences``, ``seen`` the films each user has played
    and ``cands`` the ``candidate_films``.
    """
    known = with_floor(prefs, seen, cands, k).checkpoint()
    found = known.select("user_id", F.explode("first").alias("film_id"))
    users = known.where(F.col("floor").isNotNull()).drop("first").withColumn("M", F.expr(NO_ITEMS))
    films = cands.withColumn("M", F.expr(NO_ITEMS))
    listed = reading = None
    for _ in range(TOP_ACTORS + 1):
        users = larger_sets(users, sorted_items(F.col("fav_actors"), F.col("fav_directors")))
        films = larger_sets(films, sorted_items(F.col("f_cast"), F.array_compact(F.array("director_id"))))
        common = films.groupBy("M").agg(F.count("*").alias("_n"), F.max("rp").alias("most")).where(F.col("_n") > FEW_FILMS).drop("_n").checkpoint()
        sets = common.count()
        if sets <= FEW_SETS:
            common = F.broadcast(common)
        rare = by_hash(users.join(common, "M", "left_anti"), "M").join(by_hash(films.join(common, "M", "left_anti"), "M"), "key")
        found = found.unionByName(rare.where(score_column() >= F.col("floor")).select("user_id", "film_id"))
        if not sets:
            break
        films = films.join(common, "M", "left_semi")
        users = users.drop("most").join(common, "M")
        listed = films if listed is None else listed.unionByName(films)
        reading = users if reading is None else reading.unionByName(users)
    if listed is None:
        return found.distinct()

    lists, _ = ranked_lists(listed.select("film_id", "rp", "M", F.explode(genre_subsets("f_genres")).alias("S")), ["S", "M"])
    block = F.floor((F.col("position") - 1) / BLOCK).cast("int")
    blocks = by_hash(lists, "S", "M").join(cands.select("film_id", "rp"), "film_id").groupBy("key", block.alias("block")).agg(
        F.collect_list(F.struct("position", "film_id", "rp")).alias("films")
    )
    points = F.aggregate("S", F.lit(0), lambda acc, g: acc + F.element_at("genre_points", g))
    items = F.aggregate("M", F.lit(0), lambda acc, i: acc + F.when(i["kind"] == "actor", ACTOR_POINTS).otherwise(DIRECTOR_POINTS))
    # The rating points with which a film of the list reaches the floor.
    wanted = reading.withColumn("S", F.explode(genre_subsets("top_genres"))).withColumn("least", F.col("floor") - points - items)
    wanted = by_hash(wanted.where(F.col("most") >= F.col("least")), "S", "M").select(
        "user_id", "key", "least", "reach", F.explode(F.sequence(F.lit(0), F.floor((F.col("reach") - 1) / BLOCK).cast("int"))).alias("block")
    )
    read = wanted.join(blocks, ["key", "block"]).select(
        "user_id", F.explode(F.filter("films", lambda f: (f["rp"] >= F.col("least")) & (f["position"] <= F.col("reach")))).alias("film")
    )
    return found.unionByName(read.select("user_id", "film.film_id")).distinct()


def recommend(accounts: DataFrame, facts: DataFrame, films: DataFrame, k: int = 5) -> DataFrame:
    """Best ``k`` unseen films of every account.  Columns: user_id, film_id, score, rank.

    ``facts`` are the playback facts; those of the accounts are reduced once to play
    counts per (user, film), which feed the favorites and the seen set.  Seen films are
    removed from the candidate pairs, and only then are film attributes and
    user preferences joined for the final score.
    """
    users = accounts.select("user_id").distinct()
    # Several branches read the play counts and the preferences; write them once to the shared
    # checkpoint folder instead of re-deriving them in every branch.
    checkpoint_root(accounts.sparkSession)
    plays = user_film_plays(facts.select("user_id", "film_id").join(users, "user_id", "left_semi")).checkpoint()
    seen = plays.select("user_id", "film_id")
    cands = candidate_films(films)
    favorites = all_favorites(plays, films)
    prefs = user_preferences(
        users,
        favorite_genres(plays, films, favorites),
        favorite_directors(plays, films, favorites),
        favorite_actors(plays, films, favorites),
    ).checkpoint()
    scored = (
        candidate_pairs(prefs, seen, cands, k)
        .join(seen, ["user_id", "film_id"], "left_anti")
        .join(cands, "film_id")
        .join(prefs, "user_id")
        .select("user_id", "film_id", score_column().alias("score"))
    )
    ranked = top_k(scored, ["user_id"], [F.desc("score"), F.asc("film_id")], k, "rank")
    return ranked.select("user_id", "film_id", "score", F.col("rank").cast("int"))


def score_column() -> Column:
    """Full score of a (user, film) row carrying both the film attributes and the user preferences."""
    director = F.when(F.array_contains("fav_directors", F.col("director_id")), F.lit(DIRECTOR_POINTS)).otherwise(0)
    actors = F.size(F.array_intersect("f_cast", "fav_actors")) * F.lit(ACTOR_POINTS)
    return (genre_points_column() + director + actors).cast("long") + F.col("rp")


def lookup_recommendations(user_ids: DataFrame, accounts: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Stored recommendations of the given users; 'no_recommendations' or 'unknown_user' otherwise.

    Columns: user_id, film_id, rank, status.
    """
    users = user_ids.select("user_id").distinct()
    known = accounts.select("user_id").distinct().withColumn("_known", F.lit(True))
    recs = recommendations.select("user_id", "film_id", "rank")
    joined = users.join(known, "user_id", "left").join(recs, "user_id", "left")
    status = (
        F.when(F.col("_known").isNull(), "unknown_user")
        .when(F.col("film_id").isNull(), "no_recommendations")
        .otherwise("ok")
    )
    keep_rec = F.col("_known").isNotNull()
    return joined.select(
        "user_id",
        F.when(keep_rec, F.col("film_id")).alias("film_id"),
        F.when(keep_rec, F.col("rank")).cast("int").alias("rank"),
        status.alias("status"),
    ).distinct()
