import random
import re

from pyspark.sql import functions as F

from tessera.llm import components, simhash


def roots(nodes, linked):
    """Smallest reachable node of each node, by repeated search."""
    found = {}
    for node in sorted(nodes):
        if node not in found:
            waiting = [node]
            while waiting:
                at = waiting.pop()
                if at not in found:
                    found[at] = node
                    waiting += linked(at)
    return found


def test_components_reach_the_smallest_node(spark):
    made = random.Random(3)
    links = [(made.randrange(400), made.randrange(400)) for _ in range(230)]
    links += [(i, i + 1) for i in range(1000, 1040)] + [(2000, i) for i in range(2001, 2100)] + [(7, 7)]
    near = {}
    for a, b in links:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {n: r for n, r in roots(near, near.get).items() if set(near[n]) != {n}}
    assert {r["node"]: r["component"] for r in got} == want and len(got) == len(want)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_fingerprint_follows_its_definition(spark):
    texts = ["", None, " \t", "One", "one TWO", "a b c", "a b c d e", "É É b c\x0bd\x0ce\xa0f", "x y z " * 40]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [r[0] for r in spark.createDataFrame([(s,) for s in shingles], "s string")
                  .select(F.xxhash64("s")).collect()] if shingles else []
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 3) == want
    assert rows.count() == len(texts)


def test_every_link_between_fingerprints_is_found(spark):
    made = random.Random(11)
    prints = {made.getrandbits(64) for _ in range(60)}
    for fp in [*prints][:40]:
        for bits in (1, 2, 3, 4, 5):
            prints.add(fp ^ sum(1 << b for b in made.sample(range(64), bits)))
    signed = [fp - (1 << 64) if fp >> 63 else fp for fp in sorted(prints)]
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, fp long")
    ordered = sorted(prints)
    for limit in (0, 1, 3, 5):
        want = {(i, j) for i in range(len(ordered)) for j in range(i)
                if (ordered[i] ^ ordered[j]).bit_count() <= limit}
        got = simhash.fingerprint_links(nodes, limit).collect()
        assert {(max(r), min(r)) for r in got} == want


def test_fingerprint_keys_are_never_broadcast(spark):
    nodes = spark.range(100).select(F.col("id").alias("node"), F.xxhash64("id").alias("fp"))
    plan = simhash.fingerprint_links(nodes, 3)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan


def test_groups_of_near_copies(spark):
    made = random.Random(2)
    base = [f"w{made.randrange(10**6)}" for _ in range(500)]
    other = " ".join(f"v{made.randrange(10**6)}" for _ in range(300))
    edited = " ".join([*base[:-1], "changed"])
    rows = [(5, " ".join(base)), (3, edited), (9, " ".join(base).upper()), (4, other), (8, None), (2, ""), (4, other)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = sorted((r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    prints = {i: simhash.fingerprint(t, 3) for i, t in rows}
    group = roots(prints, lambda a: [b for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3])
    assert got == sorted((i, f"{prints[i]:016x}", group[i]) for i, _ in rows)
    assert group[5] == group[9] and group[8] == 2
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
