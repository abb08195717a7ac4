"""Jobs that train models on the photo data.

Prediction jobs train only on data before a ``cutoff`` and return their predictions alongside the
actual outcomes after it, so every run doubles as a backtest.
"""

from datetime import datetime

DEFAULT_CUTOFF = datetime(2024, 3, 11)
