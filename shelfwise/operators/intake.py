"""Checks and joins for reviews and sign-ups submitted through the site.

Every check produces an ``errors`` array of reason codes (empty when valid), so accepted and
rejected rows come out of one pass and always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shelfwise.functions.ordering import asc_key, first_by
from shelfwise.functions.text import is_blank
from shelfwise.operators.numbering import number_rows
from shelfwise.operators.ratings import first_written_keys

# An email: no white space, exactly one '@', a non-empty local part, and a domain of
# non-empty dot-separated labels with at least one dot.
EMAIL_PATTERN = r"(?U)^[^\s@]+@[^\s@.]+(\.[^\s@.]+)+\z"
NAME_MIN, NAME_MAX = 4, 25
MIN_TEXT = 4

POST_KEYS = ["user_id", "item_id"]


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id; replays of a post are identical copies."""
    return posts.dropDuplicates(["post_id"])


def _codes(*pairs: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in pairs]))


def review_errors(rating: str = "rating", text: str = "review_text", item: str = "item_id",
                  rating_range: tuple[float, float] | None = None) -> Column:
    """Reason codes, in order: missing_rating, missing_text, short_text, missing_item, and -
    only when ``rating_range`` is given - rating_out_of_range for a rating outside it."""
    r, t, i = F.col(rating), F.col(text), F.col(item)
    blank_text = t.isNull() | is_blank(t)
    checks = [
        (r.isNull() | (r == 0), "missing_rating"),
        (blank_text, "missing_text"),
        (~blank_text & (F.length(t) < MIN_TEXT), "short_text"),
        (i.isNull() | is_blank(i), "missing_item"),
    ]
    if rating_range is not None:
        lo, hi = rating_range
        checks.append((r.isNotNull() & (r != 0) & ~r.between(lo, hi), "rating_out_of_range"))
    return _codes(*checks)


def validate_reviews(posts: DataFrame, rating_range: tuple[float, float] | None = None) -> DataFrame:
    """(post_id, errors, valid) per distinct post; ratings outside ``rating_range`` are errors
    only when a range is given."""
    return (distinct_posts(posts).select("post_id", review_errors(rating_range=rating_range).alias("errors"))
            .withColumn("valid", F.size("errors") == 0))


VALIDATE_REVIEWS_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) * FROM review_posts),
e AS (SELECT post_id, list_filter([
        CASE WHEN rating IS NULL OR rating = 0 THEN 'missing_rating' END,
        CASE WHEN review_text IS NULL OR trim(review_text, ' \t\n\r\x0b\x0c') = '' THEN 'missing_text' END,
        CASE WHEN review_text IS NOT NULL AND trim(review_text, ' \t\n\r\x0b\x0c') <> '' AND length(review_text) < 4
             THEN 'short_text' END,
        CASE WHEN item_id IS NULL OR trim(item_id, ' \t\n\r\x0b\x0c') = '' THEN 'missing_item' END], lambda x: x IS NOT NULL) AS errors
      FROM p)
SELECT post_id, errors, len(errors) = 0 AS valid FROM e
"""


def well_formed_email(c: str = "email") -> Column:
    return F.coalesce(F.col(c).rlike(EMAIL_PATTERN), F.lit(False))


def user_errors(email: str = "email", name: str = "user_name") -> Column:
    """Reason codes, in order: bad_email, bad_name."""
    n = F.col(name)
    return _codes(
        (~well_formed_email(email), "bad_email"),
        (n.isNull() | (F.length(n) < NAME_MIN) | (F.length(n) > NAME_MAX), "bad_name"),
    )


def validate_users(signups: DataFrame) -> DataFrame:
    """(signup_id, errors, valid) per sign-up."""
    return (signups.select("signup_id", user_errors().alias("errors"))
            .withColumn("valid", F.size("errors") == 0))


VALIDATE_USERS_SQL = """
WITH e AS (SELECT signup_id, list_filter([
        CASE WHEN email IS NULL OR NOT regexp_full_match(email, '[^\\s@]+@[^\\s@.]+(\\.[^\\s@.]+)+') THEN 'bad_email' END,
        CASE WHEN user_name IS NULL OR length(user_name) < 4 OR length(user_name) > 25 THEN 'bad_name' END],
        lambda x: x IS NOT NULL) AS errors FROM signups)
SELECT signup_id, errors, len(errors) = 0 AS valid FROM e
"""


def _earliest_post_per_pair(posts: DataFrame) -> DataFrame:
    keys = asc_key("received_at") + asc_key("posted_at") + [F.col("post_id")]
    return first_by(posts, POST_KEYS, keys, ["post_id"]).withColumnRenamed("post_id", "_first_post")


def _stored_pairs(reviews: DataFrame, posts: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id) pairs of ``reviews`` that some post names.

    The semi-join keeps the (small) post pairs on the build side, so the stored reviews are
    streamed past them - broadcast when adaptive execution measures the pairs as small -
    instead of the whole reviews table being de-duplicated for every batch of posts."""
    pairs = posts.select(*POST_KEYS).distinct()
    return (reviews.select(*POST_KEYS).join(pairs, POST_KEYS, "left_semi").distinct()
            .withColumn("_stored", F.lit(True)))


def reject_duplicate_reviews(posts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Flag posts repeating a stored (user_id, item_id) or an earlier post of the same pair
    (earlier by received_at, then posted_at, then post_id). Ids are compared exactly."""
    ps = distinct_posts(posts.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()))
    firsts = _earliest_post_per_pair(ps)
    marked = (ps.select("post_id", *POST_KEYS)
              .join(_stored_pairs(reviews, ps), POST_KEYS, "left")
              .join(firsts, POST_KEYS, "left"))
    dup = F.coalesce(F.col("_stored"), F.lit(False)) | (F.col("post_id") != F.col("_first_post"))
    return marked.select("post_id", *POST_KEYS, dup.alias("duplicate"))


REJECT_DUPLICATE_REVIEWS_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) * FROM review_posts WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
s AS (SELECT DISTINCT user_id, item_id FROM reviews),
r AS (SELECT p.*, row_number() OVER (PARTITION BY p.user_id, p.item_id
        ORDER BY received_at NULLS LAST, posted_at NULLS LAST, post_id) AS rn FROM p)
SELECT r.post_id, r.user_id, r.item_id, (s.user_id IS NOT NULL) OR r.rn > 1 AS duplicate
FROM r LEFT JOIN s ON r.user_id = s.user_id AND r.item_id = s.item_id
"""

ENRICHED_COLUMNS = ["post_id", "user_id", "item_id", "user_name", "user_idx", "item_idx", "rating",
                    "review_text", "summary", "reviewed_at"]


def enrich_posts(posts: DataFrame, members: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the member's name and user_idx and the item's item_idx (exact id matches), plus
    match flags; reviewed_at is the posting time."""
    m = members.select("user_id", "user_name", "user_idx", F.lit(True).alias("_member"))
    p = products.select("item_id", "item_idx", F.lit(True).alias("_product"))
    return (posts.join(m, "user_id", "left").join(p, "item_id", "left")
            .withColumn("reviewed_at", F.col("posted_at"))
            .withColumn("_member", F.coalesce("_member", F.lit(False)))
            .withColumn("_product", F.coalesce("_product", F.lit(False))))


def enrich_new_reviews(posts: DataFrame, members: DataFrame, products: DataFrame) -> DataFrame:
    """Enriched distinct posts with reject_reason 'unknown_user', else 'unknown_item', else null."""
    e = enrich_posts(distinct_posts(posts), members, products)
    reason = F.when(~F.col("_member"), F.lit("unknown_user")).when(~F.col("_product"), F.lit("unknown_item"))
    return e.select(*ENRICHED_COLUMNS, reason.alias("reject_reason"))


ENRICH_NEW_REVIEWS_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) * FROM review_posts)
SELECT p.post_id, p.user_id, p.item_id, m.user_name, m.user_idx, pr.item_idx, p.rating, p.review_text,
       p.summary, p.posted_at AS reviewed_at,
       CASE WHEN m.user_id IS NULL THEN 'unknown_user' WHEN pr.item_id IS NULL THEN 'unknown_item' END AS reject_reason
FROM p LEFT JOIN members m ON m.user_id = p.user_id LEFT JOIN products pr ON pr.item_id = p.item_id
"""


def intake_outcomes(posts: DataFrame, reviews: DataFrame, members: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct post, enriched, with its rejection reasons (empty when accepted).

    Eligible posts pass the review checks and name a known member and item; an eligible post is
    accepted unless its pair is already stored or an earlier eligible post of the pair exists.
    """
    e = enrich_posts(distinct_posts(posts), members, products)
    reasons = F.concat(review_errors(), _codes((~F.col("_member"), "unknown_user"),
                                                (~F.col("_product"), "unknown_item")))
    e = e.withColumn("errors", reasons)
    eligible = e.where(F.size("errors") == 0)
    firsts = _earliest_post_per_pair(eligible)
    e = e.join(_stored_pairs(reviews, eligible), POST_KEYS, "left").join(firsts, POST_KEYS, "left")
    dup_codes = _codes(
        ((F.size("errors") == 0) & F.coalesce(F.col("_stored"), F.lit(False)), "already_reviewed"),
        ((F.size("errors") == 0) & (F.col("post_id") != F.col("_first_post")), "duplicate_post"))
    return (e.withColumn("errors", F.concat("errors", dup_codes))
            .withColumn("accepted", F.size("errors") == 0)
            .select(*ENRICHED_COLUMNS, "errors", "accepted"))


ACCEPTED_COLUMNS = ["post_id", "user_id", "item_id", "user_idx", "item_idx", "user_name", "rating",
                    "review_text", "summary", "reviewed_at"]


def accepted_reviews(posts: DataFrame, reviews: DataFrame, members: DataFrame, products: DataFrame) -> DataFrame:
    """The accepted posts as review rows."""
    return intake_outcomes(posts, reviews, members, products).where("accepted").select(*ACCEPTED_COLUMNS)


ACCEPTED_REVIEWS_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) * FROM review_posts),
el AS (SELECT p.*, m.user_idx, m.user_name, pr.item_idx FROM p
       JOIN members m ON m.user_id = p.user_id JOIN products pr ON pr.item_id = p.item_id
       WHERE p.rating IS NOT NULL AND p.rating <> 0 AND p.review_text IS NOT NULL
         AND trim(p.review_text, ' \t\n\r\x0b\x0c') <> '' AND length(p.review_text) >= 4),
r AS (SELECT el.*, row_number() OVER (PARTITION BY user_id, item_id
        ORDER BY received_at NULLS LAST, posted_at NULLS LAST, post_id) AS rn FROM el)
SELECT post_id, user_id, item_id, user_idx, item_idx, user_name, rating, review_text, summary,
       posted_at AS reviewed_at
FROM r WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM reviews s WHERE s.user_id = r.user_id AND s.item_id = r.item_id)
"""


def dump_outcomes(parsed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every line of ``parse_review_lines`` with its ``outcome``: unreadable, repeated or added.

    A review is repeated if its user and item are stored already, or if another line has them too and goes first:
    one of a file with a smaller name, or written earlier in the same file.
    """
    readable = parsed.where("ok")
    firsts = first_by(readable, POST_KEYS, [F.col("file_name")] + first_written_keys(), ["line_id"]).withColumnRenamed(
        "line_id", "_first")
    marked = parsed.join(firsts, POST_KEYS, "left").join(_stored_pairs(reviews, readable), POST_KEYS, "left")
    new = F.col("_stored").isNull() & (F.col("line_id") == F.col("_first"))
    return marked.withColumn("outcome", F.when(~F.col("ok"), "unreadable").when(new, "added").otherwise("repeated")).drop(
        "_first", "_stored")


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Lines of each dump file by outcome."""
    return outcomes.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), *[
        F.count_if(F.col("outcome") == kind).alias(kind) for kind in ("unreadable", "repeated", "added")])


def signup_outcomes(signups: DataFrame, members: DataFrame) -> DataFrame:
    """Every sign-up with its rejection reasons: validation codes, 'duplicate_signup' for a later
    valid sign-up of the same email, 'email_in_use' for an email a member already holds."""
    checked = signups.withColumn("errors", user_errors())
    valid = checked.where(F.size("errors") == 0)
    keys = asc_key("submitted_at") + [F.col("signup_id")]
    firsts = first_by(valid, ["email"], keys, ["signup_id"]).withColumnRenamed("signup_id", "_first")
    in_use = members.select(F.col("user_id").alias("email")).distinct().withColumn("_in_use", F.lit(True))
    out = checked.join(firsts, "email", "left").join(in_use, "email", "left")
    ok = F.size("errors") == 0
    extra = _codes((ok & (F.col("signup_id") != F.col("_first")), "duplicate_signup"),
                   (ok & F.coalesce(F.col("_in_use"), F.lit(False)), "email_in_use"))
    return (out.withColumn("errors", F.concat("errors", extra))
            .withColumn("accepted", F.size("errors") == 0)
            .select("signup_id", "email", "user_name", "submitted_at", "errors", "accepted"))


def register_users(signups: DataFrame, members: DataFrame) -> DataFrame:
    """New member rows from accepted sign-ups; user_idx continues after the largest stored id."""
    accepted = signup_outcomes(signups, members).where("accepted")
    top = members.agg(F.max("user_idx")).first()[0]
    top = -1 if top is None else int(top)
    numbered = number_rows(accepted, [], [F.col("signup_id").asc()], "_n", None)
    return numbered.select("signup_id", F.col("email").alias("user_id"), "user_name",
                           F.col("submitted_at").alias("created_at"),
                           (F.lit(top) + F.col("_n")).cast("int").alias("user_idx"))
