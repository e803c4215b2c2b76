"""The jobs: catalog, manifest, backlog, reports, sheets and the whole run."""
