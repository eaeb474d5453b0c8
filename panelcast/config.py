"""Constants shared by the operators.

These values define what the raw feed means; they are parameters of the data, not
tuning knobs.
"""

# Observation dates outside this span are invalid.
SPAN_START = "1994-01-01"
SPAN_END = "2024-12-31"

# Value the feed uses for "no value".
SENTINEL = -999999.0

# The shock window left out of "ex_shock" scores: every target quarter of this year,
# and these extra quarter starts.
SHOCK_YEARS = (2020,)
SHOCK_EXTRA_DATES = ("2021-01-01",)

# 97.5% quantile of the standard normal distribution (two-sided 95% interval).
Z_975 = 1.959963984540054

# Rolling-origin window in months (17.5 years).
WINDOW_MONTHS = 210

# Annualisation factor of quarterly log growth: 400 * (ln x_t - ln x_{t-1}).
GROWTH_SCALE = 400.0

# Model names and their revision labels in the forecast archive.
BENCHMARK_MODELS = ("AR", "RF")
BRIDGE_MODELS = ("ADL_bridge", "RF_bridge")
BENCHMARK_LABELS = ("h1", "h2")
BRIDGE_LABELS = ("m1", "m2", "m3", "m4", "m5", "m6")
