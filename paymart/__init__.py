"""paymart: rerunnable, contract-checked Spark loads for a payroll and billing reporting mart.

The mart holds thirteen tables (transaction kinds, record types, status domains, statuses,
line-item types, the transaction registry, the work-week calendar, timecards, payroll details,
other payments on the pay and bill side, the comment dictionary and pay details) plus the
facility dimension.  Every load is a DataFrame job: it reads raw extracts, keeps the current
version of each source record, conforms values to the declared table contract, sets rows that
break it aside in a quarantine, resolves surrogate keys and writes the new table state whole.

Sub-packages:

* ``sources``   -- reading raw extracts with their declared schema; the versioned mart store.
* ``functions`` -- column expressions (digests, blank tests, time and decimal conversions).
* ``operators`` -- reusable DataFrame operators (current versions, identity numbering,
  contract checks, keyed upserts, calendar lookups, graph closure).
* ``plans``     -- the mart's table specs, loads, refresh orchestration and reports.
* ``streaming`` -- Structured Streaming variants of the incremental loads and monitors.
"""

__version__ = "0.1.0"
