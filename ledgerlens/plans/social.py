"""Social-network activity reports.

Inputs:

* ``users``      -- user_id, username, created_at (registration time, may be NULL)
* ``photos``     -- photo_id, image_url, user_id (the owner)
* ``likes``      -- user_id (the liker), photo_id; a pair may repeat and counts once
* ``comments``   -- user_id (the writer), photo_id; every row is a comment
* ``photo_tags`` -- photo_id, tag
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import top_n
from ledgerlens.operators.relational import covers_all


def oldest_users(users: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest registered users (ties by user id)."""
    return top_n(
        users.filter(F.col("created_at").isNotNull()).select("user_id", "username", "created_at"),
        [F.col("created_at").asc(), F.col("user_id").asc()],
        n,
    )


def never_posted(users: DataFrame, photos: DataFrame) -> DataFrame:
    """Users who own no photo."""
    owners = photos.select("user_id").filter(F.col("user_id").isNotNull())
    return users.select("user_id", "username").join(owners, "user_id", "left_anti")


def most_liked(users: DataFrame, photos: DataFrame, likes: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most liked photos with their owner's username (ties by photo id).

    Likes are de-duplicated and counted per photo before joining photos and owners.
    """
    per_photo = likes.select("user_id", "photo_id").distinct().groupBy("photo_id").agg(F.count(F.lit(1)).alias("likes"))
    owned = per_photo.join(photos.select("photo_id", "image_url", F.col("user_id").alias("_owner")), "photo_id")
    named = owned.join(users.select(F.col("user_id").alias("_owner"), "username"), "_owner")
    return top_n(
        named.select("photo_id", "username", "image_url", "likes"),
        [F.col("likes").desc(), F.col("photo_id").asc()],
        n,
    )


def top_tags(photo_tags: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` tags carried by the most photos (ties by tag)."""
    per_tag = photo_tags.select("photo_id", "tag").distinct().groupBy("tag").agg(F.count(F.lit(1)).alias("photos"))
    return top_n(per_tag, [F.col("photos").desc(), F.col("tag").asc()], n)


def signup_weekday(users: DataFrame) -> DataFrame:
    """Registrations per English three-letter weekday, most first."""
    return (
        users.filter(F.col("created_at").isNotNull())
        .groupBy(F.date_format("created_at", "EEE").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("registrations"))
        .orderBy(F.col("registrations").desc())
    )


def posts_per_user(users: DataFrame, photos: DataFrame) -> DataFrame:
    """Photos, users and photos per user over all users, non-posters included."""
    p = photos.agg(F.count(F.lit(1)).alias("photos"))
    u = users.agg(F.count(F.lit(1))).scalar()
    return p.withColumn("users", u).withColumn(
        "avg_posts", F.try_divide(F.col("photos").cast("double"), F.nullif("users", F.lit(0)).cast("double"))
    )


def bots(users: DataFrame, photos: DataFrame, likes: DataFrame) -> DataFrame:
    """Users who liked every photo, with the number of photos they liked."""
    covered = covers_all(likes, "user_id", "photo_id", photos, covered="liked")
    return covered.join(users.select("user_id", "username"), "user_id").select("user_id", "username", "liked")


def _likes_and_comments(likes: DataFrame, comments: DataFrame, by: list[str]) -> DataFrame:
    """Numbers of distinct likes and of comments for each value of ``by``."""
    liked = likes.select("user_id", "photo_id").distinct().select(*by, F.lit(1).alias("_like"), F.lit(0).alias("_comment"))
    both = liked.unionByName(comments.select(*by, F.lit(0).alias("_like"), F.lit(1).alias("_comment")))
    counts = both.groupBy(*by).agg(F.sum("_like").alias("likes"), F.sum("_comment").alias("comments"))
    return counts.hint("shuffle_hash")  # one short row for each value: joins need not sort both sides


def tag_engagement(tags: DataFrame, photo_tags: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Photos, likes and comments of every tag in ``tags``, in total and per photo.

    A photo counts in full for each of its tags. Likes without a user don't count.
    """
    per_photo = _likes_and_comments(likes.filter("user_id is not null"), comments, ["photo_id"])
    per_tag = (
        photo_tags.select("photo_id", "tag")
        .distinct()
        .join(per_photo, "photo_id", "left")
        .groupBy("tag")
        .agg(F.count("*").alias("photos"), F.sum("likes").alias("likes"), F.sum("comments").alias("comments"))
    )
    counts = tags.select("tag").filter("tag is not null").distinct().join(per_tag, "tag", "left").fillna(0)

    def per_photo_of(total: str) -> Column:
        return F.try_divide(F.col(total).cast("double"), F.col("photos").cast("double"))

    return counts.select(
        F.col("tag").alias("tag_name"), "photos", "likes", "comments",
        per_photo_of("likes").alias("likes_per_photo"), per_photo_of("comments").alias("comments_per_photo"),
    )


def user_activity(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """What every user posted, gave and received, and whether they liked every photo.

    Likes and comments of unknown users don't count; those on one's own photos do.
    """
    known = users.select("user_id").distinct().hint("shuffle_hash")
    likes, comments = (x.join(known, "user_id", "left_semi") for x in (likes, comments))
    given = _likes_and_comments(likes, comments, ["user_id"])
    owned = photos.select("photo_id", "user_id").distinct()
    posted = (
        owned.join(_likes_and_comments(likes, comments, ["photo_id"]), "photo_id", "left")
        .groupBy("user_id")
        .agg(F.count("*").alias("photos"), F.sum("likes").alias("likes_received"), F.sum("comments").alias("comments_received"))
    )
    counts = ["photos", "likes_given", "likes_received", "comments_given", "comments_received"]
    every = photos.agg(F.count_distinct("photo_id")).scalar()
    return (
        users.select("user_id", "username")
        .distinct()
        .join(given.withColumnsRenamed({"likes": "likes_given", "comments": "comments_given"}), "user_id", "left")
        .join(posted.hint("shuffle_hash"), "user_id", "left")
        .fillna(0, counts)
        .select("user_id", "username", *counts)
        .withColumn("liked_every_photo", (every > 0) & (F.col("likes_given") == every))
    )


def known_follows(users: DataFrame, follows: DataFrame, by: str = "follower_id") -> DataFrame:
    """The distinct ``follower_id`` and ``followee_id`` pairs of two different known users.

    They are made distinct as one set of accounts for each user in ``by``, which takes one shuffle
    for this and for finding the known ones of these users. Name the end whose lists the report collects anyway.
    """
    other = "followee_id" if by == "follower_id" else "follower_id"
    sets = follows.filter("follower_id <> followee_id").groupBy(by).agg(F.collect_set(other).alias("others"))
    pairs = sets.select(by, F.explode("others").alias(other))
    for column in pairs.columns:
        pairs = pairs.join(users.select(F.col("user_id").alias(column)).distinct(), column, "left_semi")
    return pairs.select("follower_id", "followee_id")


def follow_suggestions(users: DataFrame, follows: DataFrame, n: int = 5) -> DataFrame:
    """For each user, the ``n`` accounts they don't follow that most of those they follow do follow.

    Accounts travel as one list for each follow rather than as single rows, and are counted
    where a user's lists meet: a task holds the lists of a few users at a time. Ties go to the lower id.
    """
    pairs = known_follows(users, follows)
    onward = pairs.groupBy(F.col("follower_id").alias("followee_id")).agg(F.collect_list("followee_id").alias("onward"))
    met = (
        pairs.join(onward, "followee_id", "left")
        .repartition("follower_id")
        .groupBy("follower_id")
        .agg(F.flatten(F.collect_list("onward")).alias("onward"), F.collect_list("followee_id").alias("followed"))
    )

    @F.arrow_udf("array<struct<suggested_id long, shared long>>")
    def best(user: pa.Array, onward: pa.Array, followed: pa.Array) -> pa.Array:
        found = []
        for one, accounts, known in zip(user, onward, followed):
            ids, shared = np.unique(accounts.values.to_numpy(), return_counts=True)
            new = ~np.isin(ids, np.append(known.values.to_numpy(), one.as_py()))
            ids, shared = ids[new], shared[new]
            first = np.argsort(-shared, kind="stable")[:n]
            found.append([{"suggested_id": i, "shared": k} for i, k in zip(ids[first].tolist(), shared[first].tolist())])
        return pa.array(found, pa.list_(pa.struct([("suggested_id", pa.int64()), ("shared", pa.int64())])))

    ranked = met.select(F.col("follower_id").alias("user_id"), F.posexplode(best("follower_id", "onward", "followed")))
    return ranked.select("user_id", (F.col("pos") + 1).alias("position"), "col.suggested_id", "col.shared")


def follow_reach(users: DataFrame, follows: DataFrame) -> DataFrame:
    """Followers, followees and mutual follows of every user, and how many people a post reaches.

    A post reaches the user's followers and, as they pass it on, their followers too, each counted once.
    """
    pairs = known_follows(users, follows, by="followee_id")
    following = pairs.groupBy(F.col("follower_id").alias("user_id")).agg(F.count("*").alias("following"))
    # Readers travel as one list for each follow and are made distinct where a user's lists meet.
    passed_on = pairs.groupBy(F.col("followee_id").alias("follower_id")).agg(F.collect_list("follower_id").alias("readers"))
    met = (
        pairs.join(passed_on, "follower_id", "left")
        .repartition("followee_id")
        .groupBy(F.col("followee_id").alias("user_id"))
        .agg(
            F.flatten(F.collect_list("readers")).alias("readers"),
            F.collect_list("follower_id").alias("followers"),
            F.count_if(F.array_contains("readers", F.col("followee_id"))).alias("mutual"),
        )
    )
    others = F.array_remove(F.array_union("followers", "readers"), F.col("user_id"))
    reached = met.select(
        "user_id", F.size("followers").cast("long").alias("followers"), "mutual", F.size(others).cast("long").alias("reach")
    )
    counts = ["followers", "following", "mutual", "reach"]
    joined = users.select("user_id", "username").join(following, "user_id", "left").join(reached, "user_id", "left")
    return joined.fillna(0, counts).select("user_id", "username", *counts)
