"""Portfolio reports over the staged tables. :mod:`loanbook.reports.jobs` runs them on a folder."""
