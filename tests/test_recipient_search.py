"""The search for recipients looks at few users per term, however many share parts of their names."""

from pyspark.sql import functions as F

from audiencekit.operators.recipients import possible_users, resolve_recipients


def test_terms_meet_few_other_users(spark):
    # Made-up names: any three characters are shared by many of them.
    users = spark.range(4000).select(F.col("id").alias("user_id"), F.format_string("kadi%04d", "id").alias("username"))
    users = users.withColumns({"name": F.lit("Kadi"), "email": F.concat("username", F.lit("@mail.example"))})
    terms = users.filter("user_id % 10 = 3").select(F.col("username").alias("term"))
    found = {r["term"]: r["user_id"] for r in resolve_recipients(terms, users).collect()}
    assert found == {f"kadi{i:04}": i for i in range(3, 4000, 10)}
    pairs = possible_users(terms.withColumn("_needle", F.col("term")), users, ["username", "email"])
    assert pairs.count() <= 2 * len(found)
