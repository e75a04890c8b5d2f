"""Entity resolution for loyalty accounts that likely belong to the same person.

Two accounts are linked if they share a canonical email, or if they share a name and their emails
are one edit apart. Each connected component of these links is treated as one person.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    replace,
    sequence,
    substr,
    substring_index,
)

from tillhouse.functions.text import is_email, is_missing
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import salted_join
from tillhouse.scratch import checkpoint


def canonicalize_email(email: Column) -> Column:
    """Remove dots and the ``+tag`` suffix from the local part, since mail servers ignore them."""
    local_part = substring_index(substring_index(email, "@", 1), "+", 1)
    domain = substring_index(email, "@", -1)
    return concat(replace(local_part, lit("."), lit("")), lit("@"), domain)


def link_accounts(records: DataFrame) -> DataFrame:
    """Map each valid email to a person id (that person's smallest email) and account count."""
    email = col("cust_email")
    email_names = records.filter(is_email(email)).select(email, "full_name").distinct()
    nodes = checkpoint(email_names.withColumn("node", canonicalize_email(email)))
    components = connected_components(_find_typo_links(nodes))
    accounts = checkpoint(
        salted_join(nodes, components, ["node"], "left")
        .select("cust_email", coalesce("root", "node").alias("person"))
        .distinct()
    )
    people = accounts.groupBy("person").agg(
        F.min("cust_email").alias("person_id"), count("*").alias("accounts")
    )
    return salted_join(accounts, people, ["person"]).select(
        "cust_email", "person_id", "accounts"
    )


def _find_typo_links(nodes: DataFrame) -> DataFrame:
    """Return edges between canonical emails that connect same-name accounts one edit apart.

    Blocking keys are generated by substituting or inserting a wildcard at each position of an
    email. Two emails are one edit apart if and only if they share a key. This avoids pairwise
    comparison, and the block size is bounded by the alphabet size no matter how common a name is.
    The wildcard is a space, which no email contains.
    """
    with_name = nodes.filter(~is_missing(col("full_name")))
    shared_names = with_name.groupBy("full_name").count().filter(col("count") > 1)
    candidates = salted_join(with_name, shared_names, ["full_name"], "left_semi")

    email = col("cust_email")
    position = col("cut")
    exploded = candidates.withColumn("cut", explode(sequence(lit(0), length(email))))
    wildcards = [
        concat(
            left(email, position), lit(" "), substr(email, position + 1 + num_replaced)
        )
        for num_replaced in (0, 1)
    ]
    blocking_keys = exploded.select(
        "node", "full_name", explode(array(*wildcards)).alias("wildcard")
    )
    min_node = F.min("node").over(Window.partitionBy("wildcard", "full_name"))
    return blocking_keys.select("node", min_node.alias("other"))
