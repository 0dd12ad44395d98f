"""Small hand-written inputs with results derived by hand from the mapping rules.

All names, ids and texts below are made up for the tests.
"""

TEI = "http://www.tei-c.org/ns/1.0"
KB = "http://example.org/kb/"

SAMPLE_XML = """<TEI xmlns="http://www.tei-c.org/ns/1.0">
  <teiHeader>
    <taxonomy xml:id="topics"><category xml:id="tides"><catDesc>Tides</catDesc></category></taxonomy>
  </teiHeader>
  <text>
    <body><div n="1"><head>Log</head><p><persName ref="#mira-holt">Mira</persName> reached <placeName ref="#port-elm">Port Elm</placeName> in <date when="1921">1921</date> <rs type="ship">by ferry</rs>: <quote>salt &amp; <rs type="concept" ana="#tides">tides</rs></quote></p></div></body>
    <back>
      <person xml:id="mira-holt">
        <persName>Mira Holt</persName>
        <persName>M. Holt</persName>
        <birth when="1890-04-02"> <placeName>Port Elm</placeName></birth>
        <trait type="eyes">grey</trait>
        <note><date when="1999"/></note>
        <idno type="Wikidata">https://www.wikidata.org/wiki/Q901/</idno>
        <idno type="VIAF">https://viaf.org/viaf/77</idno>
      </person>
      <place xml:id="port-elm">
        <placeName>Port Elm</placeName>
        <location>
          <address><country>Norland</country></address>
          <date type="founded" when="1700">1702</date>
          <geo>1.5 2.5</geo>
        </location>
        <idno type="Wikidata">Q902</idno>
      </place>
      <object xml:id="chart">
        <objectIdentifier><objectName>Harbour Chart</objectName></objectIdentifier>
        <idno type="Wikidata">Q903</idno>
      </object>
      <relation name="servedIn" active="#mira-holt" passive="##port-elm"/>
      <relation name="issued" active="#mira-holt" passive="#chart"/>
      <relation name="worksFor" active="#mira-holt" passive="#guild"/>
      <relation name="likes" active="#mira-holt" passive="#tides"/>
    </back>
  </text>
</TEI>"""

SKOS = "http://www.w3.org/2004/02/skos/core#"
FOAF = "http://xmlns.com/foaf/0.1/"
SCHEMA = "https://schema.org/"
CRM = "http://www.cidoc-crm.org/cidoc-crm/"
WD = "http://www.wikidata.org/entity/"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
SAME = "http://www.w3.org/2002/07/owl#sameAs"
XSD = "http://www.w3.org/2001/XMLSchema#"

REGISTRY = [("tides", SKOS + "Concept", False), ("mira-holt", FOAF + "Person", False),
            ("port-elm", SCHEMA + "City", False), ("chart", SCHEMA + "Map", True),
            ("guild", FOAF + "Organization", False)]
ASSERTIONS = [("chart", CRM + "P2_has_type", WD + "Q903", "iri"),
              ("guild", SCHEMA + "award", "Medal", "literal")]


def iri(s, p, o):
    return (s, p, o, "iri", "")


def lit(s, p, o, dt=""):
    return (s, p, o, "literal", dt)


SAMPLE_GRAPH = {
    iri(KB + "tides", RDF_TYPE, SKOS + "Concept"),
    lit(KB + "tides", SCHEMA + "name", "Tides"),
    iri(KB + "mira-holt", RDF_TYPE, FOAF + "Person"),
    lit(KB + "mira-holt", FOAF + "name", "Mira Holt"),
    iri(KB + "mira-holt", SAME, WD + "Q901"),
    iri(KB + "mira-holt", SAME, "https://viaf.org/viaf/77"),
    lit(KB + "mira-holt", SCHEMA + "birthDate", "1890-04-02", XSD + "date"),
    lit(KB + "mira-holt", KB + "trait_eyes", "grey"),
    iri(KB + "mira-holt", SCHEMA + "workLocation", KB + "port-elm"),
    iri(KB + "port-elm", RDF_TYPE, SCHEMA + "City"),
    lit(KB + "port-elm", SCHEMA + "name", "Port Elm"),
    iri(KB + "port-elm", SAME, WD + "Q902"),
    lit(KB + "port-elm", SCHEMA + "addressCountry", "Norland"),
    lit(KB + "port-elm", SCHEMA + "foundingDate", "1702", XSD + "gYear"),
    iri(KB + "chart", RDF_TYPE, SCHEMA + "Map"),
    lit(KB + "chart", SCHEMA + "name", "Harbour Chart"),
    iri(KB + "chart", "http://purl.org/dc/terms/creator", KB + "mira-holt"),
    iri(KB + "chart", CRM + "P2_has_type", WD + "Q903"),
}

SAMPLE_BODY = ('<div class="section"><h2>Log</h2><p><span class="person">Mira</span> reached '
               '<span class="place">Port Elm</span> in 1921 by ferry: <span class="quote">salt '
               '&amp; <span class="object">tides</span></span></p></div>')
