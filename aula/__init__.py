"""aula: a PySpark batch analytics engine for school workforce, enrolment and EU-funding extracts.

It profiles raw extracts, reconciles school codes between facts and the registry,
repairs gaps with flagged placeholder schools, quarantines rows that break the
warehouse constraints, loads a star schema idempotently and reports on it.
Every job is a lazy DataFrame plan; Catalyst and AQE choose the physical strategy.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
