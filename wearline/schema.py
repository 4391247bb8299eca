"""Column names shared by the telemetry operators."""

MACHINE = ["dataset_id", "split", "unit_id"]
CYCLE_KEY = MACHINE + ["cycle"]
SETTINGS = ["op_setting_1", "op_setting_2", "op_setting_3"]
SENSORS = [f"sensor_{i}" for i in range(1, 22)]
TELEMETRY_COLUMNS = CYCLE_KEY + SETTINGS + SENSORS + ["received_at"]

# The fourteen sensors that carry degradation signal in the turbofan fleets
# (the ones left after dropping flat and prior-listed sensors), in numeric order.
INFORMATIVE_SENSORS = [
    "sensor_2", "sensor_3", "sensor_4", "sensor_7", "sensor_8", "sensor_9", "sensor_11",
    "sensor_12", "sensor_13", "sensor_14", "sensor_15", "sensor_17", "sensor_20", "sensor_21",
]
# The first five informative sensors feed the spectral-power features.
SPECTRAL_SENSORS = INFORMATIVE_SENSORS[:5]

ROLL_WINDOWS = (5, 10, 30)
LAGS = (1, 3, 5)
SPECTRAL_WINDOW = 10
SEQUENCE_LENGTH = 30
RUL_CAP = 125
HORIZONS = (30, 72)
