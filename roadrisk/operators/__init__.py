"""DataFrame operators: each takes DataFrames and column names and returns a lazy DataFrame.

Modules: ``cleaning`` (complete rows, shapes), ``profiling`` (missing values, types, distinct
counts, summaries, preview), ``frequency`` (counts, top-k, shares, count matrices, approximate
top-k), ``temporal`` (hour and weekday patterns), ``risk`` (area threshold and labels),
``labels`` (severity targets), ``versions`` (latest versions, feed merge), ``features``
(category codes and model inputs), ``split`` (exact stratified split), ``models`` (forests) and
``metrics`` (accuracy, report, confusion matrix).
"""
