"""Jobs composed from the operators: normalisation, ingest, warehouse load, reports."""
