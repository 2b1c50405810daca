"""DataFrame-to-DataFrame operators: ingest, gold marts, checks, profiles, audits, encoding."""
