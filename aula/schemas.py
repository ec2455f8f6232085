"""Declarative specs of the raw extracts and of the eight warehouse tables.

A spec lists, per warehouse column, the raw column it comes from, its Spark type,
its maximum length in characters (the warehouse's VARCHAR limits) and whether a
NULL rejects the row. Validation, conforming and table creation all read these
specs, so a limit is stated once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_SIMPLE = {"bigint": LongType(), "int": IntegerType(), "string": StringType(), "double": DoubleType()}


def spark_type(name: str) -> DataType:
    """The Spark type for a SQL type name used in the specs (no session needed)."""
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    return DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[name]


@dataclass(frozen=True)
class Col:
    name: str
    source: str | None
    dtype: str
    max_len: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    id_column: str | None
    columns: tuple[Col, ...]
    partition_by: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    extra: tuple[Col, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        names = [self.id_column] if self.id_column else []
        return names + [c.name for c in self.columns] + [c.name for c in self.extra]

    def col(self, name: str) -> Col:
        for c in self.columns + self.extra:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def struct(self) -> StructType:
        fields = [StructField(self.id_column, spark_type("bigint"))] if self.id_column else []
        for c in self.columns + self.extra:
            fields.append(StructField(c.name, spark_type(c.dtype)))
        return StructType(fields)


# ---------------------------------------------------------------- raw extracts
RAW_TABLES = ("personale", "iscrizioni", "anagrafe_scuole", "progetti_eu", "importi_fesr", "importi_fse")

PERSONALE_COLUMNS = (
    "annoscolastico", "provincia", "ordinescuola", "tipoposto", "fasciaeta",
    "docentititolarimaschi", "docentititolarifemmine",
)
ISCRIZIONI_COLUMNS = ("annoscolastico", "codicescuola", "ordinescuola", "annocorso", "fasciaeta", "alunni")
ANAGRAFE_COLUMNS = (
    "riga", "codicescuola", "denominazionescuola", "codiceistitutoriferimento",
    "denominazioneistitutoriferimento", "indirizzoscuola", "capscuola", "descrizionecomune",
    "provincia", "regione", "areageografica", "indirizzoemailscuola", "indirizzopecscuola",
    "sitowebscuola", "descrizionetipologiagradoistruzionescuola", "descrizionecaratteristicascuola",
    "indicazionesededirettivo", "indicazionesedeomnicomprensivo", "sedescolastica",
)

PERSONALE_SCHEMA = StructType([
    StructField(n, spark_type("bigint" if n.startswith(("anno", "docenti")) else "string"))
    for n in PERSONALE_COLUMNS
])
ISCRIZIONI_SCHEMA = StructType([
    StructField(n, spark_type("bigint" if n in ("annoscolastico", "annocorso", "alunni") else "string"))
    for n in ISCRIZIONI_COLUMNS
])
ANAGRAFE_SCHEMA = StructType([
    StructField(n, spark_type("bigint" if n == "riga" else "string")) for n in ANAGRAFE_COLUMNS
])


def _raw_schema(spec_columns, overrides: dict[str, str]) -> StructType:
    return StructType([
        StructField(c.source, spark_type(overrides.get(c.source, "string" if c.dtype == "string" else c.dtype)))
        for c in spec_columns
    ])


# ---------------------------------------------------------------- warehouse
DIM_TEMPO = TableSpec(
    "dim_tempo", "id_tempo",
    (
        Col("anno_scolastico", "annoscolastico", "int", required=True),
        Col("anno_inizio", None, "int"),
        Col("anno_fine", None, "int"),
    ),
    keys=("anno_scolastico",),
)

DIM_PROVINCE = TableSpec(
    "dim_province", "id_provincia",
    (
        Col("provincia", "provincia", "string", 100, True),
        Col("regione", "regione", "string", 100),
        Col("area_geografica", None, "string", 50),
        Col("codice_istat_provincia", None, "string", 10),
    ),
    keys=("provincia",),
)

DIM_SCUOLE = TableSpec(
    "dim_scuole", "id_scuola",
    (
        Col("codice_scuola", "codicescuola", "string", 20, True),
        Col("denominazione_scuola", "denominazionescuola", "string", 500),
        Col("codice_istituto_riferimento", "codiceistitutoriferimento", "string", 20),
        Col("denominazione_istituto", "denominazioneistitutoriferimento", "string", 500),
        Col("indirizzo", "indirizzoscuola", "string", 255),
        Col("cap", "capscuola", "string", 10),
        Col("comune", "descrizionecomune", "string", 100),
        Col("provincia", "provincia", "string", 100),
        Col("regione", "regione", "string", 100),
        Col("area_geografica", "areageografica", "string", 50),
        Col("email", "indirizzoemailscuola", "string", 255),
        Col("pec", "indirizzopecscuola", "string", 255),
        Col("sito_web", "sitowebscuola", "string", 255),
        Col("tipologia_grado", "descrizionetipologiagradoistruzionescuola", "string", 100),
        Col("caratteristica_scuola", "descrizionecaratteristicascuola", "string", 255),
        Col("sede_direttivo", "indicazionesededirettivo", "string", 5),
        Col("sede_omnicomprensivo", "indicazionesedeomnicomprensivo", "string", 5),
        Col("sede_scolastica", "sedescolastica", "string", 5),
        Col("scuola_attiva_2025", "scuola_attiva_2025", "string", 2),
    ),
    keys=("codice_scuola",),
)

FACT_PERSONALE = TableSpec(
    "fact_personale", "id_personale",
    (
        Col("anno_scolastico", "annoscolastico", "int", required=True),
        Col("provincia", "provincia", "string", 100, True),
        Col("ordine_scuola", "ordinescuola", "string", 100, True),
        Col("tipo_posto", "tipoposto", "string", 50, True),
        Col("fascia_eta", "fasciaeta", "string", 50, True),
        Col("docenti_maschi", "docentititolarimaschi", "int", required=True),
        Col("docenti_femmine", "docentititolarifemmine", "int", required=True),
    ),
    partition_by=("anno_scolastico",),
    extra=(Col("totale_docenti", None, "int"), Col("perc_femmine", None, "double")),
)

FACT_ALUNNI = TableSpec(
    "fact_alunni", "id_alunni",
    (
        Col("anno_scolastico", "annoscolastico", "int", required=True),
        Col("codice_scuola", "codicescuola", "string", None, True),
        Col("ordine_scuola", "ordinescuola", "string", None, True),
        Col("anno_corso", "annocorso", "int"),
        Col("fascia_eta", "fasciaeta", "string"),
        Col("numero_alunni", "alunni", "int", required=True),
    ),
    partition_by=("anno_scolastico",),
)

FACT_PROGETTI_EU = TableSpec(
    "fact_progetti_eu", "id_progetto",
    (
        Col("anno_avviso", "annoavviso", "int", required=True),
        Col("codice_avviso", "codiceavviso", "int"),
        Col("tipo_fondo", "tipofondo", "string", 20),
        Col("codice_programma", "codiceprogramma", "string", 50),
        Col("denominazione_programma", "denominazioneprogramma", "string", 500),
        Col("codice_istituto_originario", "codiceistitutooriginario", "string", 20),
        Col("codice_istituto_attualizzato", "codiceistitutoattualizzato", "string", 20),
        Col("codice_candidatura", "codicecandidatura", "bigint"),
        Col("codice_progetto", "codiceprogetto", "string", 100),
        Col("stato_candidatura", "statocandidatura", "string", 100),
        Col("importo_autorizzato", "importoautorizzato", "decimal(15,2)"),
        Col("importo_erogato", "importoerogato", "decimal(15,2)"),
        Col("importo_certificato", "importocertificato", "decimal(15,2)"),
        Col("importo_rendicontato_ue", "importorendicontatoue", "decimal(15,2)"),
        Col("codice_area_territoriale", "codiceareaterritoriale", "string", 20),
        Col("descrizione_area_territoriale", "descrizioneareaterritoriale", "string", 100),
        Col("codice_istat_comune", "codiceistatcomune", "int"),
    ),
    partition_by=("anno_avviso",),
    extra=(Col("perc_erogato", None, "decimal(20,2)"), Col("perc_certificato", None, "decimal(20,2)")),
)


def _importi(name: str) -> TableSpec:
    return TableSpec(
        name, "id_importo",
        (
            Col("codice_asse", "codiceasse", "string", 50),
            Col("tipo_fondo", "tipofondo", "string", 20),
            Col("codice_programma", "codiceprogramma", "string", 50),
            Col("denominazione_programma", "denominazioneprogramma", "string", 500),
            Col("codice_avviso", "codiceavviso", "int"),
            Col("anno_avviso", "annoavviso", "int"),
            Col("codice_istituto", "codiceistituto", "string", 20),
            Col("codice_candidatura", "codicecandidatura", "bigint"),
            Col("descrizione_ciclo", "descrizioneciclo", "string", 500),
            Col("codice_area_territoriale", "codiceareaterritoriale", "string", 20),
            Col("descrizione_area_territoriale", "descrizioneareaterritoriale", "string", 100),
            Col("codice_istat_comune", "codiceistatcomune", "int"),
            Col("codice_voce_costo", "codicevocecosto", "string", 50),
            Col("descrizione_voce_costo", "descrizionevocecosto", "string", 500),
            Col("importo_autorizzato", "importoautorizzato", "decimal(15,2)"),
            Col("importo_certificato", "importocertificato", "decimal(15,2)"),
            Col("importo_rimodulato", "importorimodulato", "decimal(15,2)"),
        ),
        partition_by=("anno_avviso",),
    )


FACT_IMPORTI_FESR = _importi("fact_importi_fesr")
FACT_IMPORTI_FSE = _importi("fact_importi_fse")

# Declared types of the raw project and cost-item extracts (codes and years as bigint).
PROGETTI_EU_SCHEMA = _raw_schema(
    FACT_PROGETTI_EU.columns, {"annoavviso": "bigint", "codiceavviso": "bigint", "codiceistatcomune": "bigint"}
)
IMPORTI_SCHEMA = _raw_schema(
    FACT_IMPORTI_FESR.columns, {"annoavviso": "bigint", "codiceavviso": "bigint", "codiceistatcomune": "bigint"}
)
RAW_SCHEMAS = {
    "personale": PERSONALE_SCHEMA,
    "iscrizioni": ISCRIZIONI_SCHEMA,
    "anagrafe_scuole": ANAGRAFE_SCHEMA,
    "progetti_eu": PROGETTI_EU_SCHEMA,
    "importi_fesr": IMPORTI_SCHEMA,
    "importi_fse": IMPORTI_SCHEMA,
}

DIMENSIONS = (DIM_TEMPO, DIM_PROVINCE, DIM_SCUOLE)
FACTS = (FACT_PERSONALE, FACT_ALUNNI, FACT_PROGETTI_EU, FACT_IMPORTI_FESR, FACT_IMPORTI_FSE)
WAREHOUSE_TABLES = DIMENSIONS + FACTS
SPECS = {t.name: t for t in WAREHOUSE_TABLES}

# Foreign keys: the dimension whose key a fact's column refers to.
REFERENCES = {
    "fact_personale": {"anno_scolastico": "dim_tempo", "provincia": "dim_province"},
    "fact_alunni": {"anno_scolastico": "dim_tempo", "codice_scuola": "dim_scuole"},
    "fact_progetti_eu": {"codice_istituto_attualizzato": "dim_scuole"},
    "fact_importi_fesr": {"codice_istituto": "dim_scuole"},
    "fact_importi_fse": {"codice_istituto": "dim_scuole"},
}

# Quarantine reasons, in the order that decides which one a row with several faults gets.
REASONS = (
    "duplicate code",
    "missing value",
    "too long",
    "out of range",
    "unknown year",
    "unknown province",
    "unknown school",
)

QUARANTINE = StructType([
    StructField("tabella", spark_type("string")),
    StructField("reason", spark_type("string")),
    StructField("riga_sorgente", spark_type("string")),
    StructField("anno", spark_type("bigint")),
])
