"""DataFrame operators: quality rules, mapping, protection, catalog, reconciliation, audit chains, target loads,
profiles, versions and record-link components."""
