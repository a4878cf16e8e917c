"""Test identity clusters, near-duplicate emails and record linkage against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pytest

from ringfence.operators.components import connected_components
from ringfence.operators.similarity import find_one_edit_pairs
from ringfence.plans.contacts import identity, linkage, queries
from ringfence.sources.tables import Tables
from tests.support.compare import assert_same_rows, database
from tests.support.plain_files import normalize_phone
from tests.support.tables import time_from_noon, frame, make_lead, mobile, make_tables


def find_connected_components(edges) -> list[set]:
    """Return the connected components of an undirected graph using breadth-first search."""
    neighbours = defaultdict(set)
    components = []
    visited = set()
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in neighbours:
        component, frontier = set(), {start} - visited
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        visited |= component
        components += [component] if component else []
    return components


@pytest.mark.parametrize("small_graph", [0, 40, 10_000])
def test_connected_components_match_bfs(spark, small_graph):
    rng = random.Random(3)
    edges = list(pairwise(range(150))) + [(1000, 1000 + n) for n in range(1, 80)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(200)]
    actual = defaultdict(set)
    edges_df = frame(
        spark, "a long, b long", edges + edges[:5] + [(-1, -1), (-2, None)]
    )
    for node, component in connected_components(edges_df, small_graph).collect():
        actual[component].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )
    assert all(component in nodes for component, nodes in actual.items())


def test_identity_clusters_match_bfs(spark, data_dir):
    records, linked_keys = {}, defaultdict(set)
    for source, record_id, phone, email in (
        database(data_dir)
        .sql(
            "SELECT 'applicant', row_id, phone, email FROM applicants UNION ALL "
            "SELECT 'buyer', clienteid, celular, email FROM buyers UNION ALL "
            "SELECT 'lead', row_id, coalesce(phone_1, phone, celular), email FROM leads"
        )
        .fetchall()
    ):
        phone = normalize_phone(phone) or ""
        email = (email or "").strip().lower()
        valid_keys = [phone] * (len(phone) in (10, 11)) + [email] * ("@" in email)
        records[source, record_id] = valid_keys
        if len(valid_keys) == 2:
            linked_keys[phone].add(email)
            linked_keys[email].add(phone)
    edges = [
        (record, key)
        for record, keys in records.items()
        for key in [record, *(key for key in keys if len(linked_keys[key]) <= 20)]
    ]
    clusters = [
        [node for node in component if node in records]
        for component in find_connected_components(edges)
    ]
    expected = [
        (*record, *min(cluster), len(cluster))
        for cluster in clusters
        for record in cluster
    ]
    assert_same_rows(
        queries.contact_identity_clusters(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize("emails, size", [(20, 20), (21, 1)])
def test_phone_with_too_many_emails_does_not_link_records(spark, emails, size):
    tables = make_tables(
        spark, leads=[make_lead(n, phone_1=mobile(0)) for n in range(emails)]
    )
    assert {
        row.cluster_size for row in identity.identity_clusters(tables).collect()
    } == {size}


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


def test_finds_all_one_edit_pairs(spark):
    texts = {
        "".join(letters)
        for size in range(5)
        for letters in product("aé🌻", repeat=size)
    }
    base = "the.quick.brown.fox@example.com"
    texts |= {
        base[:n] + inserted + base[n + num_deleted :]
        for n in range(32)
        for inserted in ("", "x")
        for num_deleted in (0, 1)
    }
    texts |= {"ab" * 2500, "ab" * 1200 + "c" + "ab" * 1300}
    expected = [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    ]
    input_df = frame(spark, "text string", [(text,) for text in [*texts, None]])
    assert_same_rows(find_one_edit_pairs(input_df, "text").collect(), expected)


def test_near_duplicate_emails_match_brute_force(spark, data_dir):
    db = database(data_dir)
    raw_emails = db.sql("SELECT email FROM leads WHERE email LIKE '%@%'").fetchall()
    counts = Counter(email.strip().lower() for (email,) in raw_emails)
    expected = [
        (a, b, counts[a], counts[b])
        for a, b in combinations(sorted(counts), 2)
        if is_one_edit_apart(a, b)
    ]
    assert expected
    assert_same_rows(queries.near_duplicate_emails(spark, data_dir).collect(), expected)


def test_leads_link_to_buyers_only_when_a_match_rule_applies(spark):
    # The name, tax id and address are made up for the test.
    buyer = {
        "nome": "Érica D'Ávila Souza",
        "cpf": "012.345.678-90",
        "address": "Rua das Flores, 12",
        "cidade": "São Bento",
        "celular": mobile(99),
        "email": "erica77@example.com",
    }
    same_address = {"address": "R. das Flores 12; fundos", "city": "SAO BENTO"}

    def make_same_name_lead(address: str, **overrides) -> dict:
        return {"name": "Erica Souza", **same_address, "address": address, **overrides}

    cases = [
        ({"name": " ERICA  SOUZA", "cpf": "1234567890"}, "tax_id_and_name"),
        ({"name": "Erica", "cpf": "01234567890"}, "tax_id_and_first_name"),
        (
            {"name": "Kika Souza", "cpf": "01234567890", **same_address},
            "tax_id_last_name_and_address",
        ),
        ({"name": "Erica de Souza", **same_address}, "name_and_address"),
        ({"name": "Erica Souza", "email": "erica77@work.example"}, "name_and_mailbox"),
        ({"name": "Erika Souza", "cpf": "01234567890"}, "tax_id_and_similar_name"),
        ({"name": "Erica Soza", **same_address}, "similar_name_and_address"),
        ({"name": "Ericka Souza", **same_address}, "similar_name_and_address"),
        (make_same_name_lead("Rua das Florez, nº 12"), "name_and_similar_address"),
        (
            make_same_name_lead("Rua das Flores, 12", cpf="01234567809"),
            "name_and_address",
        ),
        (make_same_name_lead("Rua das Flores, 12", cpf="52998224725"), None),
        (make_same_name_lead("Rua das Flores, 13"), None),
        ({"name": "Erica Souza"}, None),
        ({"name": "Paulo Souza", **same_address}, None),
        ({"name": "Paulo Lima", "cpf": "01234567890"}, None),
        ({"name": None, "cpf": None, "email": None}, None),
        ({"name": "Ana Reis", "cpf": "111.111.111-11"}, None),
        ({"name": "Rui Melo", "cpf": "98765432100"}, None),
        (
            {
                "name": "Erica Souza",
                **same_address,
                "phone_1": mobile(99),
                "email": buyer["email"],
            },
            None,
        ),
    ]
    placeholder_id_buyer = {"nome": "Ana Reis", "cpf": "11111111111"}
    buyer_without_purchases = {"nome": "Rui Melo", "cpf": "98765432100"}
    tables = make_tables(
        spark,
        leads=[make_lead(n, **fields) for n, (fields, _) in enumerate(cases)],
        buyers=[buyer, buyer, placeholder_id_buyer, buyer_without_purchases],
        purchases=[
            {"clienteid": n, "ambiente": "P", "datahora": time_from_noon()}
            for n in (1, 2, 3)
        ],
    )
    actual_df = linkage.match_leads_to_buyers(tables).select(
        "row_id", "clienteid", "evidence"
    )
    assert_same_rows(
        actual_df.collect(),
        [(n, 1, rule) for n, (_, rule) in enumerate(cases, 1) if rule],
    )


def test_address_match_requires_full_street_and_house_number(spark):
    # The name, tax ids and addresses are made up for the test.
    addresses = [
        "Rua 7 de Setembro, 100",
        "Av. Presidente 15 de Novembro, 20",
        "Rua A, 5",
    ]
    buyers = [
        {"nome": "Ana Reis", "cidade": "Bento", "address": address}
        for address in addresses
    ]
    buyers += [
        {**buyers[2], "address": "Rua Nova, 1", "cpf": cpf}
        for cpf in ("52998224725", None)
    ]
    cases = {
        "R. 7 de Setembro 100, apto 3": 1,
        "Presidente 15 de Novembro 20": 2,
        "Rua Nova, 1": 5,
        "Av. 7 de Abril, 2500": None,
        "Rua 7 de Setembro, 999": None,
        "Rua 8 de Setembro, 100": None,
        "Presidente 15 de Novembro 21": None,
        "Rua B, 5": None,
    }
    person = {"name": "Ana Reis", "city": "Bento", "cpf": "01234567890"}
    tables = make_tables(
        spark,
        leads=[
            make_lead(n, address=address, **person) for n, address in enumerate(cases)
        ],
        buyers=buyers,
        purchases=[
            {"clienteid": n, "ambiente": "P", "datahora": time_from_noon()}
            for n in range(1, 6)
        ],
    )
    actual = (
        linkage.match_leads_to_buyers(tables).select("row_id", "clienteid").collect()
    )
    assert_same_rows(
        actual,
        [(n, buyer_id) for n, buyer_id in enumerate(cases.values(), 1) if buyer_id],
    )


def count_shuffled_rows(plan) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_rows = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_rows + (metric.get().value() if metric.isDefined() else 0)


def test_shared_address_does_not_shuffle_a_row_per_character(spark):
    # The names and addresses are made up for the test.
    addresses = [f"Rua das Flores, {n}" for n in range(100)]
    tables = make_tables(
        spark,
        leads=[
            make_lead(n, name="Mariana Souza", city="Bento", address=a)
            for n, a in enumerate(addresses)
        ],
        buyers=[
            {"nome": "Marianna Souza", "cidade": "Bento", "address": address}
            for address in addresses
        ],
        purchases=[
            {"clienteid": n, "ambiente": "P", "datahora": time_from_noon()}
            for n in range(1, 101)
        ],
    )
    actual_df = linkage.match_leads_to_buyers(tables)
    pairs = [(row.row_id, row.clienteid) for row in actual_df.collect()]
    assert_same_rows(pairs, [(n, n) for n in range(1, 101)])
    assert count_shuffled_rows(
        actual_df._jdf.queryExecution().executedPlan()
    ) < 20 * len(addresses)


@pytest.mark.parametrize("crowd", [0, 3, linkage.HOT_KEY_THRESHOLD])
def test_linkage_with_hot_keys_matches_brute_force(spark, crowd):
    # The names, tax ids and addresses are made up for the test.
    rng = random.Random(4)
    choices = {
        "first_name": ["ANA", "ANNA", "INA", "A", "RUI"],
        "last_name": ["REIS", "REI", "RE", "MELO"],
        "street": ["FLORES", "FLOREZ", "FLORE", "FLOR", "NOVA"],
        "house": ["1", "2"],
        "tax_id": [None, "01234567890", "01234567809", "99234567890", "52998224725"],
        "mailbox": [f"box{n}" for n in range(12)],
    }
    people = [
        {field: rng.choice(values) for field, values in choices.items()}
        for _ in range(300)
    ]
    for person in people:
        person["name"] = "{first_name} {last_name}".format(**person)
    buyers, leads = people[:40], people[40:]

    def matches_rule(a: dict, b: dict, rule: str) -> bool:
        x, y = a["tax_id"], b["tax_id"]
        if x and y and x[:5] != y[:5] and x[6:] != y[6:]:
            return False
        if rule in linkage.EXACT_MATCH_RULES:
            return all(
                a[field] and a[field] == b[field]
                for field in linkage.EXACT_MATCH_RULES[rule]
            )
        fuzzy_field, *exact_fields = linkage.FUZZY_MATCH_RULES[rule]
        x, y = a[fuzzy_field], b[fuzzy_field]
        is_similar = min(len(x), len(y)) >= 5 and (x == y or is_one_edit_apart(x, y))
        return is_similar and all(
            a[field] and a[field] == b[field] for field in exact_fields
        )

    def make_raw_fields(person: dict, domain: str) -> dict:
        address = "Rua {street}, {house}".format(**person)
        email = f"{person['mailbox']}@{domain}"
        return {"cpf": person["tax_id"], "address": address, "email": email}

    expected = []
    for row_id, person in enumerate(leads, 1):
        candidates = product(linkage.MATCH_RULES, enumerate(buyers, 1))
        expected += [
            (row_id, n, rule)
            for rule, (n, b) in candidates
            if matches_rule(person, b, rule)
        ][:1]
    assert {rule for *_, rule in expected} == set(linkage.MATCH_RULES)
    tables = make_tables(
        spark,
        leads=[
            make_lead(
                n,
                name=person["name"],
                city="Bento",
                **make_raw_fields(person, "example.org"),
            )
            for n, person in enumerate(leads)
        ],
        buyers=[
            {"nome": b["name"], "cidade": "Bento", **make_raw_fields(b, "example.com")}
            for b in buyers
        ],
        purchases=[
            {"clienteid": n, "ambiente": "P", "datahora": time_from_noon()}
            for n in range(1, 41)
        ],
    )
    actual_df = linkage.match_leads_to_buyers(tables, crowd).select(
        "row_id", "clienteid", "evidence"
    )
    assert_same_rows(actual_df.collect(), expected)


def test_linkage_precision_and_recall_with_tax_ids_masked(spark, samples):
    data_dir = str(samples / "sf0.1")
    leads = Tables(spark, data_dir).leads
    masked_tables = Tables(
        spark, data_dir, leads=leads.withColumn("cpf", leads.cpf.substr(0, 0))
    )
    matches = linkage.match_leads_to_buyers(masked_tables).toArrow()
    db = database(data_dir)
    db.register("matches", matches)
    checked, confirmed = db.sql(
        r"SELECT count(*), count_if(ltrim(regexp_replace(leads.cpf, '\D', '', 'g'), '0') = "
        r"ltrim(regexp_replace(buyers.cpf, '\D', '', 'g'), '0')) FROM matches "
        "JOIN leads USING (row_id) JOIN buyers USING (clienteid) "
        "WHERE leads.cpf NOT NULL AND buyers.cpf NOT NULL"
    ).fetchall()[0]
    assert checked > 500 and confirmed >= 0.98 * checked

    baseline_df = linkage.match_leads_to_buyers(Tables(spark, data_dir))
    tax_id_matches = {
        row.row_id for row in baseline_df.filter("evidence LIKE 'tax_id%'").collect()
    }
    assert len(
        tax_id_matches.intersection(matches["row_id"].to_pylist())
    ) >= 0.85 * len(tax_id_matches)
