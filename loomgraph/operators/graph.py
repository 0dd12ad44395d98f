"""Operators over triple tables: merging, counting, Turtle terms, layout and exploration.

A graph is a set: a DataFrame of the five triple columns, distinct.  Merging is a union
followed by one distinct, whose partial aggregation removes repeats before the shuffle.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomgraph.functions.components import connected_components, within_hops
from loomgraph.functions.intervals import count_covering
from loomgraph.functions.ranking import global_rank
from loomgraph.functions.text import escape_turtle_string, percent_encode_iri
from loomgraph.functions.triangles import count_triangles
from loomgraph.model import (BASE_IRI, FOAF_NAME, FOAF_PERSON, OWL_SAME_AS, RDF_TYPE, SCHEMA_NAME,
                             TRIPLE_COLUMNS, WIKIDATA_ENTITY, XSD, XSD_DATE, XSD_GYEAR)
from loomgraph.session import stage

# A prefixed name's local part: letters of any script, digits, '_' and '-', not first '-'.
LOCAL_NAME = r"^[\p{L}\p{Nd}_][\p{L}\p{Nd}_-]*$"


def distinct_triples(triples: DataFrame) -> DataFrame:
    """Set semantics: each triple once."""
    return triples.select(*TRIPLE_COLUMNS).distinct()


def merge_graphs(*graphs: DataFrame) -> DataFrame:
    """Set union by exact term."""
    out = graphs[0].select(*TRIPLE_COLUMNS)
    for g in graphs[1:]:
        out = out.unionByName(g.select(*TRIPLE_COLUMNS))
    return out.distinct()


def count_triples(triples: DataFrame) -> DataFrame:
    """``(n_triples)`` of the distinct triples."""
    return distinct_triples(triples).agg(F.count(F.lit(1)).alias("n_triples"))


def _prefix_rows(prefixes: DataFrame) -> list[tuple[str, str]]:
    rows = [(r["prefix"], r["stem"]) for r in prefixes.select("prefix", "stem").collect()]
    return sorted(rows, key=lambda r: (-len(r[1]), r[0]))


def compact_expr(col, prefix_rows: list[tuple[str, str]], used: bool = False):
    """Turtle form of an IRI column: ``prefix:local`` with the longest matching stem when the
    local part is a safe name, else ``<IRI>`` percent-encoded.  With ``used`` the
    expression gives the prefix used instead (NULL for none)."""
    out = None
    for prefix, stem in prefix_rows:
        rest = F.substring(col, len(stem) + 1, 1 << 30)
        hit = col.startswith(stem)
        value = (F.when(rest.rlike(LOCAL_NAME), F.lit(prefix) if used
                        else F.concat(F.lit(prefix + ":"), rest)))
        out = F.when(hit, value) if out is None else out.when(hit, value)
    bare = F.lit(None).cast("string") if used else F.concat(F.lit("<"), percent_encode_iri(col),
                                                           F.lit(">"))
    if out is None:
        return bare
    return F.coalesce(out.otherwise(F.lit(None)), bare) if not used else out.otherwise(bare)


def compact_iris(triples: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Each triple with its three terms in short Turtle form."""
    return compact_terms(distinct_triples(triples), prefixes)


def compact_terms(triples: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Like ``compact_iris`` for triples that are already distinct, without another shuffle."""
    rows = _prefix_rows(prefixes)
    s, p, o = F.col("subject"), F.col("predicate"), F.col("object")
    literal = F.concat(F.lit('"'), escape_turtle_string(o), F.lit('"'),
                       F.when(F.col("datatype") != "",
                              F.concat(F.lit("^^"), compact_expr(F.col("datatype"), rows)))
                       .otherwise(F.lit("")))
    return triples.select(
        *TRIPLE_COLUMNS,
        compact_expr(s, rows).alias("subject_term"),
        F.when(p == RDF_TYPE, F.lit("a")).otherwise(compact_expr(p, rows)).alias("predicate_term"),
        F.when(F.col("object_kind") == "iri", compact_expr(o, rows)).otherwise(literal)
        .alias("object_term"))


def expand_names(df: DataFrame, col: str, prefixes: DataFrame, out: str = "iri") -> DataFrame:
    """Add ``out``: the full IRI written by the Turtle IRI term in ``col``.

    ``prefix:local`` becomes the prefix's stem followed by the local part, ``<iri>`` the
    text between the brackets, and ``a`` rdf:type.  A prefix that ``prefixes`` does not
    bind gives NULL.  The prefix table is broadcast after a size check.
    """
    term = F.col(col)
    bracketed = term.startswith("<") & term.endswith(">")
    stems = (prefixes.select(F.col("prefix").alias("_prefix"),
                                        F.col("stem").alias("_stem")))
    named = df.withColumn("_prefix", F.when(~bracketed & term.contains(":"),
                                            F.substring_index(term, ":", 1)))
    iri = (F.when(term == "a", F.lit(RDF_TYPE))
           .when(bracketed, F.regexp_extract(term, r"^<(.*)>$", 1))
           .when(F.col("_stem").isNotNull(),
                 F.concat(F.col("_stem"), F.regexp_extract(term, r"^[^:]*:(.*)$", 1))))
    return named.join(stems, "_prefix", "left").withColumn(out, iri).drop("_prefix", "_stem")


def used_prefixes(triples: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The prefixes a Turtle export of ``triples`` declares, with their @prefix lines."""
    rows = _prefix_rows(prefixes)
    t = distinct_triples(triples)
    used = [compact_expr(F.col("subject"), rows, used=True),
            F.when(F.col("predicate") != RDF_TYPE, compact_expr(F.col("predicate"), rows, True)),
            F.when(F.col("object_kind") == "iri", compact_expr(F.col("object"), rows, True)),
            F.when(F.col("datatype") != "", compact_expr(F.col("datatype"), rows, True))]
    found = t.select(F.explode(F.array(*used)).alias("prefix")).filter(F.col("prefix").isNotNull())
    has_datatype = t.filter(F.col("datatype") != "").select(F.lit("xsd").alias("prefix")).limit(1)
    names = found.unionByName(has_datatype).distinct()
    stems = prefixes.select("prefix", "stem").unionByName(
        prefixes.sparkSession.createDataFrame([("xsd", XSD)], "prefix string, stem string")
        .join(prefixes.select("prefix"), "prefix", "left_anti"))
    out = names.join(F.broadcast(stems), "prefix")
    return out.select(
        F.row_number().over(Window.orderBy("prefix")).cast("int").alias("position"),
        "prefix", "stem",
        F.concat(F.lit("@prefix "), F.col("prefix"), F.lit(": <"), F.col("stem"),
                 F.lit("> .")).alias("line"))


def subject_blocks(terms: DataFrame) -> DataFrame:
    """One Turtle block per subject: 'a' first, then predicates and objects by full text."""
    key = F.struct(F.when(F.col("predicate") == RDF_TYPE, 0).otherwise(1).alias("k"),
                   F.col("predicate").alias("p"))
    groups = (terms.groupBy("subject", "predicate", "predicate_term")
              .agg(F.array_sort(F.collect_list(F.struct("object", "datatype", "object_term")))
                   .alias("objs"))
              .select("subject", key.alias("key"),
                      F.concat(F.col("predicate_term"), F.lit(" "),
                               F.array_join(F.transform("objs", lambda x: x["object_term"]),
                                            ",\n        ")).alias("group")))
    subject_terms = terms.select("subject", "subject_term").distinct()
    blocks = (groups.groupBy("subject")
              .agg(F.array_sort(F.collect_list(F.struct("key", "group"))).alias("gs"))
              .join(subject_terms, "subject")
              .select("subject", F.concat(F.col("subject_term"), F.lit(" "),
                                          F.array_join(F.transform("gs", lambda x: x["group"]),
                                                       " ;\n    "),
                                          F.lit(" .\n")).alias("block")))
    return blocks


def in_degrees(triples: DataFrame) -> DataFrame:
    """``(subject, in_degree)`` per subject of distinct ``triples``: how many triples have
    that subject as their IRI object."""
    degree = (triples.filter(F.col("object_kind") == "iri")
              .groupBy(F.col("object").alias("subject"))
              .agg(F.count(F.lit(1)).alias("in_degree")))
    subjects = triples.select("subject").distinct()
    return (subjects.join(degree, "subject", "left")
            .select("subject", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")))


def order_subjects(triples: DataFrame) -> DataFrame:
    """Subjects ranked by how often they occur as IRI objects, then by IRI."""
    ranked = in_degrees(distinct_triples(triples))
    return global_rank(ranked, ["in_degree", "subject"]).select(
        "subject", "in_degree", F.col("position").cast("bigint").alias("position"))


def graph_edges(triples: DataFrame, base: str = BASE_IRI) -> DataFrame:
    """Entity-to-entity edges: IRI objects under the base, not types or sameAs."""
    return (distinct_triples(triples)
            .filter((F.col("object_kind") == "iri") & ~F.col("predicate").isin(RDF_TYPE, OWL_SAME_AS)
                    & F.col("object").startswith(base))
            .select(F.col("subject").alias("src"), "predicate", F.col("object").alias("dst")))


def subject_names(triples: DataFrame) -> DataFrame:
    """``(iri, name)``: the smallest name literal of every subject that has one."""
    return (triples.filter((F.col("object_kind") == "literal")
                           & F.col("predicate").isin(FOAF_NAME, SCHEMA_NAME))
            .groupBy(F.col("subject").alias("iri")).agg(F.min("object").alias("name")))


def graph_vertices(triples: DataFrame, edges: DataFrame) -> DataFrame:
    """Subjects and edge endpoints with their smallest name and class and their degrees."""
    t = distinct_triples(triples)
    ids = (t.select(F.col("subject").alias("iri"))
           .unionByName(edges.select(F.col("src").alias("iri")))
           .unionByName(edges.select(F.col("dst").alias("iri"))).distinct())
    classes = (t.filter(F.col("predicate") == RDF_TYPE)
               .groupBy(F.col("subject").alias("iri")).agg(F.min("object").alias("class_iri")))
    out_deg = edges.groupBy(F.col("src").alias("iri")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = edges.groupBy(F.col("dst").alias("iri")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (ids.join(subject_names(t), "iri", "left").join(classes, "iri", "left")
            .join(out_deg, "iri", "left").join(in_deg, "iri", "left")
            .select("iri", "name", "class_iri",
                    F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")))


def entity_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected groups of entities, edges taken as undirected."""
    labels = connected_components(vertices.select(F.col("iri").alias("id")), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
            .select(F.col("id").alias("iri"), "component", "component_size"))


def sameas_clusters(triples: DataFrame) -> DataFrame:
    """IRIs grouped by owl:sameAs links followed transitively in both directions."""
    links = (distinct_triples(triples)
             .filter((F.col("predicate") == OWL_SAME_AS) & (F.col("object_kind") == "iri"))
             .select(F.col("subject").alias("src"), F.col("object").alias("dst")))
    ids = (links.select(F.col("src").alias("id"))
           .unionByName(links.select(F.col("dst").alias("id"))).distinct())
    labels = connected_components(ids, links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "component")
            .select(F.col("id").alias("iri"), F.col("component").alias("cluster"),
                    "cluster_size"))


def identical_entities(triples: DataFrame, base: str = BASE_IRI) -> DataFrame:
    """``(iri, fused)``: entities that owl:sameAs links declare identical, with the one IRI that
    stands for them all: the shortest of the cluster, then the smallest.  That IRI itself and
    entities without such links are not listed."""
    members = sameas_clusters(triples).filter(F.col("iri").startswith(base)).select("iri", "cluster")
    chosen = members.groupBy("cluster").agg(
        F.min(F.struct(F.char_length("iri").alias("n"), "iri")).alias("best"))
    return (members.join(chosen, "cluster").select("iri", F.col("best.iri").alias("fused"))
            .filter("iri != fused"))


def fuse_entities(triples: DataFrame, identical: DataFrame) -> DataFrame:
    """Replace subjects and IRI objects by the IRIs that ``identical`` (iri, fused) gives.

    Names, classes and dates of fused entities are all kept.  sameAs links from an entity to
    itself say nothing and go.
    """
    subjects = identical.select(F.col("iri").alias("subject"), F.col("fused").alias("_s"))
    objects = identical.select(F.col("iri").alias("object"), F.lit("iri").alias("object_kind"),
                               F.col("fused").alias("_o"))
    fused = (triples.join(subjects, "subject", "left").join(objects, ["object", "object_kind"], "left")
             .withColumn("subject", F.coalesce("_s", "subject"))
             .withColumn("object", F.coalesce("_o", "object")))
    empty = ((F.col("predicate") == OWL_SAME_AS) & (F.col("object_kind") == "iri")
             & (F.col("subject") == F.col("object")))
    return distinct_triples(fused.filter(~empty))


def graph_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Triples in exactly one of two graphs: ``change`` is 'added' or 'removed'."""
    both = (old.select(*TRIPLE_COLUMNS, F.lit(-1).alias("_side"))
            .unionByName(new.select(*TRIPLE_COLUMNS, F.lit(1).alias("_side"))))
    sides = both.groupBy(*TRIPLE_COLUMNS).agg(F.min("_side").alias("_min"), F.max("_side").alias("_max"))
    return (sides.filter("_min = _max")
            .select(F.when(F.col("_max") == 1, "added").otherwise("removed").alias("change"),
                    *TRIPLE_COLUMNS))


def entity_timeline(triples: DataFrame) -> DataFrame:
    """Dated statements with the year, month and day that their value names.

    A value is ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD`` with an optional minus sign for years
    before 0.  Any other value, or a month or day that the Gregorian calendar lacks, gives NULLs.
    """
    part = lambda i: F.regexp_extract(
        "object", r"\A(-?[0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2}))?)?\z", i).try_cast("int")
    y, m, d = F.col("_y"), F.col("_m"), F.col("_d")
    leap = (y % 4 == 0) & ((y % 100 != 0) | (y % 400 == 0))
    days = (F.when(m == 2, F.when(leap, 29).otherwise(28)).when(m.isin(4, 6, 9, 11), 30).otherwise(31))
    real = (m.isNull() | m.between(1, 12)) & (d.isNull() | d.between(1, days))
    dated = (distinct_triples(triples).filter(F.col("datatype").isin(XSD_DATE, XSD_GYEAR))
             .withColumn("_y", part(1)).withColumn("_m", part(2)).withColumn("_d", part(3)))
    names = subject_names(triples).withColumnRenamed("iri", "subject")
    return dated.join(names, "subject", "left").select(
        "subject", "name", "predicate", "object", "datatype", F.when(real, y).alias("year"),
        F.when(real, m).alias("month"), F.when(real, d).alias("day"))


EVENT = "http://www.cidoc-crm.org/cidoc-crm/E5_Event"
EVENT_DATE = "http://purl.org/dc/terms/date"
BIRTH, DEATH = "https://schema.org/birthDate", "https://schema.org/deathDate"
FIRST_DAY = -4_400_000  # before the year -9999, in days from 1970


def covered_days(triples: DataFrame) -> DataFrame:
    """``subject, predicate, first, last``: the days that a subject's dates under a predicate cover.

    A year or month covers all its days, and several dates also what lies between them.  Days count
    from ``FIRST_DAY``.
    """
    day = lambda month, of_month: F.unix_date(F.make_date("year", month, of_month)) - FIRST_DAY
    first = day(F.coalesce("month", F.lit(1)), F.coalesce("day", F.lit(1)))
    month_end = F.unix_date(F.last_day(F.make_date("year", F.coalesce("month", F.lit(12)), F.lit(1)))) - FIRST_DAY
    last = F.when(F.col("day").isNull(), month_end).otherwise(first)
    return (entity_timeline(triples).filter("year IS NOT NULL").groupBy("subject", "predicate")
            .agg(F.min(first).alias("first"), F.max(last).alias("last")))


def entity_clustering(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``iri, n_neighbours, n_triangles, clustering`` of every vertex.

    ``clustering`` is the share of its pairs of neighbours that are neighbours themselves, NULL with
    fewer than two neighbours.
    """
    counts = count_triangles(edges).withColumnRenamed("id", "iri")
    n, triangles = (F.coalesce(c, F.lit(0).cast("long")) for c in ("n_neighbours", "n_triangles"))
    return vertices.select("iri").join(counts, "iri", "left").select(
        "iri", n.alias("n_neighbours"), triangles.alias("n_triangles"),
        F.when(n > 1, triangles / (n * (n - 1) / 2)).alias("clustering"))


def people_alive_at_events(triples: DataFrame) -> DataFrame:
    """``event, n_surely, n_possibly``: people born before each event and not dead before it, for all
    days that their dates and the event's may mean, and for some."""
    days = stage(covered_days(triples), "covered-days")
    of_class = lambda iri: (triples.filter((F.col("predicate") == RDF_TYPE) & (F.col("object") == iri))
                            .select("subject").distinct())
    dates = lambda predicate, a, b: days.filter(F.col("predicate") == predicate).select(
        "subject", F.col("first").alias(a), F.col("last").alias(b))
    people = stage(dates(BIRTH, "b1", "b2").join(dates(DEATH, "d1", "d2"), "subject")
                   .join(of_class(FOAF_PERSON), "subject", "left_semi"), "lifetimes")
    events = dates(EVENT_DATE, "e1", "e2").join(of_class(EVENT), "subject", "left_semi")

    def counted(rows: DataFrame, low: str, high: str, first: str, last: str, name: str) -> DataFrame:
        lifetimes = people.filter(f"{low} <= {high}").select(F.col(low).alias("low"), F.col(high).alias("high"))
        points = rows.withColumns({"first": F.col(first), "last": F.col(last)})
        return count_covering(lifetimes, points).withColumnRenamed("n", name).drop("first", "last")

    surely = counted(stage(events, "events"), "b2", "d1", "e1", "e2", "n_surely")
    return (counted(surely, "b1", "d2", "e2", "e1", "n_possibly")
            .select(F.col("subject").alias("event"), "n_surely", "n_possibly"))


def choose_prefixes(bindings: DataFrame) -> DataFrame:
    """``(prefix, stem, n_files)``: one stem per prefix and a prefix for every stem.

    ``bindings`` holds distinct (file_path, prefix, stem).  A prefix keeps the stem that most
    files bind it to.  A stem left without one gets its most frequent prefix (``ns`` for the
    empty one) with the smallest free number.  Each choice depends on those before it, so the
    Spark driver makes them, from one row per distinct binding: vocabulary, not graph data.
    """
    files = dict(bindings.select("file_path", "stem").distinct().groupBy("stem").count().collect())
    counts = bindings.groupBy("prefix", "stem").count().collect()
    by_use = sorted(counts, key=lambda r: (-r["count"], r["stem"], r["prefix"]))
    chosen: dict[str, str] = {}
    favourite: dict[str, str] = {}
    for row in by_use:
        chosen.setdefault(row["prefix"], row["stem"])
        favourite.setdefault(row["stem"], row["prefix"])
    for stem in sorted(files.keys() - set(chosen.values())):
        name = favourite[stem] or "ns"
        chosen[next(f"{name}{i}" for i in itertools.count(1) if f"{name}{i}" not in chosen)] = stem
    return bindings.sparkSession.createDataFrame(
        [(prefix, stem, files[stem]) for prefix, stem in sorted(chosen.items())],
        "prefix string, stem string, n_files bigint")


def entity_neighbourhood(edges: DataFrame, start: str, k: int = 2) -> DataFrame:
    """Vertices within ``k`` undirected hops of ``start``, with the hop count."""
    return within_hops(edges, start, k).select("iri", F.col("hops").cast("int").alias("hops"))


def sameas_conflicts(triples: DataFrame) -> DataFrame:
    """Subjects linked to two or more distinct Wikidata items."""
    items = (distinct_triples(triples)
             .filter((F.col("predicate") == OWL_SAME_AS)
                     & F.col("object").startswith(WIKIDATA_ENTITY))
             .select("subject", "object").distinct())
    return (items.groupBy("subject")
            .agg(F.count(F.lit(1)).alias("n_items"), F.array_sort(F.collect_list("object"))
                 .alias("items"))
            .filter(F.col("n_items") >= 2))


def class_conflicts(triples: DataFrame) -> DataFrame:
    """Subjects with two or more distinct classes."""
    classes = (distinct_triples(triples).filter(F.col("predicate") == RDF_TYPE)
               .select("subject", "object").distinct())
    return (classes.groupBy("subject")
            .agg(F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("object"))
                 .alias("classes"))
            .filter(F.col("_n") >= 2).select("subject", "classes"))


def approx_subjects_per_class(triples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct subjects per class, about 1% relative error."""
    return (triples.filter(F.col("predicate") == RDF_TYPE)
            .groupBy(F.col("object").alias("class_iri"))
            .agg(F.approx_count_distinct("subject", rsd).alias("approx_subjects")))


def cross_source_subjects(documents: DataFrame, facts: DataFrame) -> DataFrame:
    """Subjects described by both graphs, with their triple counts and shared triples."""
    d = distinct_triples(documents)
    f = distinct_triples(facts)
    n_doc = d.groupBy("subject").agg(F.count(F.lit(1)).alias("n_doc_triples"))
    n_fact = f.groupBy("subject").agg(F.count(F.lit(1)).alias("n_fact_triples"))
    shared = (d.join(f, list(TRIPLE_COLUMNS), "left_semi").groupBy("subject")
              .agg(F.count(F.lit(1)).alias("n_shared")))
    return (n_doc.join(n_fact, "subject").join(shared, "subject", "left")
            .select("subject", "n_doc_triples", "n_fact_triples",
                    F.coalesce("n_shared", F.lit(0)).cast("bigint").alias("n_shared")))
