"""Small hand-built extracts for golden and edge-case tests (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aula.schemas import ANAGRAFE_COLUMNS, ANAGRAFE_SCHEMA, ISCRIZIONI_SCHEMA, PERSONALE_SCHEMA

PROJECT_SCHEMA = (
    "annoavviso bigint, codiceavviso bigint, tipofondo string, codiceprogramma string, "
    "denominazioneprogramma string, codiceistitutooriginario string, codiceistitutoattualizzato string, "
    "codicecandidatura bigint, codiceprogetto string, statocandidatura string, "
    "importoautorizzato decimal(15,2), importoerogato decimal(15,2), importocertificato decimal(15,2), "
    "importorendicontatoue decimal(15,2), codiceareaterritoriale string, descrizioneareaterritoriale string, "
    "codiceistatcomune bigint"
)
COST_ITEM_SCHEMA = (
    "codiceasse string, tipofondo string, codiceprogramma string, denominazioneprogramma string, "
    "codiceavviso bigint, annoavviso bigint, codiceistituto string, codicecandidatura bigint, "
    "descrizioneciclo string, codiceareaterritoriale string, descrizioneareaterritoriale string, "
    "codiceistatcomune bigint, codicevocecosto string, descrizionevocecosto string, "
    "importoautorizzato decimal(15,2), importocertificato decimal(15,2), importorimodulato decimal(15,2)"
)


def staff(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (year, province, level, post, age band, men, women)."""
    return spark.createDataFrame(rows, PERSONALE_SCHEMA)


def enrolment(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (year, code, level, grade, age band, pupils)."""
    return spark.createDataFrame(rows, ISCRIZIONI_SCHEMA)


def registry(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Registry rows given as dicts of the columns that matter; others are NULL."""
    full = [tuple(r.get(c) for c in ANAGRAFE_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ANAGRAFE_SCHEMA)


def projects(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.split()[0] for f in PROJECT_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], PROJECT_SCHEMA)


def cost_items(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.split()[0] for f in COST_ITEM_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], COST_ITEM_SCHEMA)


# The golden case: year 202324 throughout.
Y = 202324
GOLDEN_STAFF = [
    (Y, "MILANO", "PRIMARIA", "NORMALE", "OLTRE 54", 10, 90),
    (Y, "MILANO", "SECONDARIA", "SOSTEGNO", "FINO A 34", 5, 5),
    (Y, "ROMA", "PRIMARIA", "NORMALE", "TRA 45 E 54", 20, 60),
    (Y, "ROMA", "SECONDARIA", "NORMALE", "OLTRE 54", 0, 0),
    (Y, "AOSTA", "PRIMARIA", "NORMALE", "OLTRE 54", 1, 9),
]
GOLDEN_REGISTRY = [
    {"riga": 1, "codicescuola": "MI01", "denominazionescuola": "First", "provincia": "MILANO", "regione": "LOMBARDIA", "capscuola": "20121"},
    {"riga": 2, "codicescuola": "MI01", "denominazionescuola": "Second", "provincia": "MILANO", "regione": "LOMBARDIA", "capscuola": "20121"},
    {"riga": 3, "codicescuola": "RM01", "denominazionescuola": "Third", "provincia": "ROMA", "regione": "Lazio", "capscuola": "00184"},
    {"riga": 4, "codicescuola": "NA01", "denominazionescuola": "Fourth", "provincia": "NAPOLI", "regione": "CAMPANIA", "capscuola": "80121"},
]
GOLDEN_ENROLMENT = [
    (Y, "MI01", "PRIMARIA", 1, "6 ANNI", 600),
    (Y, "MI01", "PRIMARIA", 2, "7 ANNI", 500),
    (Y, "RM01", "PRIMARIA", 1, "6 ANNI", 760),
    (Y, "XX99", "PRIMARIA", 1, "6 ANNI", 140),
]
GOLDEN_PROJECTS = [
    {"annoavviso": 2023, "tipofondo": "FESR", "codiceprogetto": "P1", "codiceistitutoattualizzato": "MI01",
     "importoautorizzato": "1000.00", "importoerogato": "500.00", "importocertificato": "250.00",
     "descrizioneareaterritoriale": "Regioni piu sviluppate", "statocandidatura": "CHIUSA", "codicecandidatura": 1, "codiceavviso": 10},
    {"annoavviso": 2023, "tipofondo": "FESR", "codiceprogetto": "P1", "codiceistitutoattualizzato": "RM01",
     "importoautorizzato": "0.00", "importoerogato": "10.00", "importocertificato": "0.00",
     "descrizioneareaterritoriale": "Regioni piu sviluppate", "statocandidatura": "CHIUSA", "codicecandidatura": 1, "codiceavviso": 10},
    {"annoavviso": 2023, "tipofondo": "FESR", "codiceprogetto": "P2", "codiceistitutoattualizzato": None,
     "importoautorizzato": "300.00", "importoerogato": None, "importocertificato": "100.00",
     "descrizioneareaterritoriale": "Regioni piu sviluppate", "statocandidatura": "CHIUSA", "codicecandidatura": 2, "codiceavviso": 10},
]


def decimalize(rows: list[dict], fields=("importoautorizzato", "importoerogato", "importocertificato", "importorendicontatoue", "importorimodulato")) -> list[dict]:
    from decimal import Decimal

    return [{k: (Decimal(v) if k in fields and v is not None else v) for k, v in r.items()} for r in rows]
