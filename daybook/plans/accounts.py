"""Customer accounts that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.components import connected_components


def same_person_accounts(accounts: DataFrame, folder: str) -> DataFrame:
    """(customer_id, person_id, accounts) of every account of a person who has several.

    ``accounts`` has customer_id, first_name, last_name, email, phone, address
    and postal_code.  Two are linked if their full names differ in one
    character at most (added, removed or replaced) and their e-mail, digits of
    the phone, or address with postal code are the same; case and outer spaces
    don't matter, and a missing contact is the same as none.  A person is what
    links connect, named by the smallest customer_id.

    No pairs are compared.  Under a shared contact, names that replace one
    character agree in the rest, and a longer name without one character is
    the shorter one.  Each account is listed under these forms of its name and
    linked to one account of the list, so a contact that very many accounts
    share is as cheap as any other.  ``folder`` takes intermediate results and
    must be shared by all executors.
    """
    clean = lambda c: F.lower(F.trim(c))
    filled = lambda c: F.when(F.length(c) > 0, c)
    part = lambda c: F.coalesce(clean(F.col(c)), F.lit(""))
    contacts = F.array_compact(F.array(
        F.concat(F.lit("e-mail "), filled(clean(F.col("email")))),
        F.concat(F.lit("phone "), filled(F.regexp_replace("phone", r"\D", ""))),
        F.concat(F.lit("address "), filled(clean(F.col("address"))), F.lit("\n"), filled(clean(F.col("postal_code")))),
    ))
    named = accounts.select("customer_id", F.trim(F.concat(part("first_name"), F.lit(" "), part("last_name"))).alias("name"), F.explode(contacts).alias("contact"))
    places = F.sequence(F.lit(1), F.length("name"))
    before, after = lambda n: F.substring("name", F.lit(1), n - 1), lambda n: F.substring("name", n + 1, F.length("name"))
    forms = F.when(F.length("name") > 0, F.concat(
        F.array(F.struct(F.col("name").alias("form"), F.lit(True).alias("whole"))),
        # the replaced character's place stays open
        F.transform(places, lambda n: F.struct(F.concat(before(n), F.lit("\n"), after(n)).alias("form"), F.lit(True).alias("whole"))),
        F.transform(places, lambda n: F.struct(F.concat(before(n), after(n)).alias("form"), F.lit(False).alias("whole"))),
    ))
    listed = named.select("customer_id", "contact", F.explode(forms).alias("f")).select("customer_id", "contact", "f.*")
    # names that only lack a character each are linked through the name without it, if anyone has that
    heads = listed.filter("whole").groupBy("contact", "form").agg(F.min("customer_id").alias("head"))
    links = listed.join(heads, ["contact", "form"]).filter("customer_id <> head").select("customer_id", "head").distinct()
    people = connected_components(links, folder)
    sizes = people.groupBy("component").agg(F.count("*").alias("accounts"))
    return people.join(sizes, "component").select(F.col("node").alias("customer_id"), F.col("component").alias("person_id"), "accounts")
