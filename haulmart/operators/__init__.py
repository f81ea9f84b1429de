"""DataFrame operators of the haulage pipeline.

- ``clean``: raw trips to silver (repeat removal, defaults, validity, text and
  date normalisation), blank rows and empty columns of exports.
- ``marts``: the five aggregate marts.
- ``quality``: repeat, parse-failure, model-conflict and reconciliation reports.
- ``analytics``: utilisation, approximate fleet sizes, quantiles, outliers,
  connected fleets.
- ``volumes``: balance of each area, forecast of each material group.
- ``arrivals``: how late trips arrive.
- ``warehouse``: table contracts, constraint reports, conform and keyed upsert.
- ``learn``: models learned from the trips (volume regression, material group
  repair).
"""
