"""Runnable reports and jobs: each reads the landed tables from a folder and composes the
operators into one Spark plan (or a short sequence of them for jobs that fit models)."""
