"""Batch jobs, one module per subject: ``covid`` (disease panel), ``housing`` (property sales),
``salaries`` (salary survey), ``trends`` (monthly tag counts), ``market`` (saved market-data and
news responses), ``brokerage`` (requests, settlement, ledger), ``blog`` (posts and their
changes), ``accounts`` (registration) and ``profiles`` (table profiles)."""
