"""Accounts of one person against a comparison of all pairs."""

import itertools
import random
import re

from daybook.plans.accounts import same_person_accounts

SCHEMA = "customer_id long, first_name string, last_name string, email string, phone string, address string, postal_code string"


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(a) == len(b) + 1 and any(a[:n] + a[n + 1 :] == b for n in range(len(a)))


def expected(rows):
    clean = lambda x: (x or "").strip().lower()

    def contacts(row):
        _, _, _, email, phone, address, code = row
        found = {("e", clean(email)), ("p", re.sub(r"\D", "", phone or "")), ("a", clean(address) and clean(code) and clean(address) + "\n" + clean(code))}
        return {c for c in found if c[1]}

    name = lambda row: f"{clean(row[1])} {clean(row[2])}".strip()
    person = {row[0]: row[0] for row in rows}

    def top(x):
        while person[x] != x:
            x = person[x]
        return x

    for a, b in itertools.combinations(rows, 2):
        if name(a) and name(b) and one_edit(name(a), name(b)) and contacts(a) & contacts(b):
            low, high = sorted((top(a[0]), top(b[0])))
            person[high] = low
    tops = [top(row[0]) for row in rows]
    return sorted((row[0], t, tops.count(t)) for row, t in zip(rows, tops) if tops.count(t) > 1)


def found(spark, rows, folder):
    return sorted(tuple(r) for r in same_person_accounts(spark.createDataFrame(rows, SCHEMA), folder).collect())


def test_invented_accounts(spark, scratch):
    # made-up people; few names and contacts, so that many agree by one letter or by chance
    rng = random.Random(9)
    pick = lambda *options: rng.choice(options)
    rows = [(
        n * pick(1, -1), pick("Ann", "Anna", "ann ", "Ana", "Zoë", "Zo", None, ""), pick("Lee", "Leë", "eel", "Le", "Lees", None),
        pick(None, "", *(f"{x}@mail.example" for x in range(25))), pick(None, "n/a", *(f"+1 ({x:02}) 5" for x in range(25))),
        pick(None, "1 Long Road", *(f"{x} Road" for x in range(25))), pick("1000", "1000 ", None, ""),
    ) for n in range(1, 160)]
    want = expected(rows)
    assert len({p for _, p, _ in want}) > 5
    assert found(spark, rows, scratch) == want


def test_letters_that_change_places_are_two_edits(spark, scratch):
    rows = [(1, "ab", "x", "m@mail.example", None, None, None), (2, "ba", "x", "m@mail.example", None, None, None)]
    assert found(spark, rows, scratch) == []


def test_a_contact_that_everyone_shares(spark, scratch):
    # numbers of four digits lead from one to the next by single digits, so all names are connected
    rows = [(n, f"Name{n % 1000:04}", "Same", "desk@mail.example", None, None, None) for n in range(1, 3001)]
    assert found(spark, rows, scratch) == [(n, 1, 3000) for n in range(1, 3001)]
