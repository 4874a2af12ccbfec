"""Channel catalogue: names, model feature order and thresholds.

A channel is the lower-cased code of a sensor type. Six channels feed the
irrigation model; two more (ph, leaf_wetness) are stored and shown but not
modelled.
"""

# The six modelled channels, in the order the classifier was trained on.
FEATURES = ["soil_temp", "co2", "air_temp", "air_humidity", "soil_moisture", "light"]

# The same six channels in the order a device lists them in its batch body.
DEVICE_ORDER = ["air_temp", "air_humidity", "soil_temp", "soil_moisture", "light", "co2"]

# What feature files call each channel.
FILE_NAMES = {
    "temperatura_ar": "air_temp",
    "umidade_ar": "air_humidity",
    "temperatura_solo": "soil_temp",
    "umidade_solo": "soil_moisture",
    "luminosidade": "light",
    "qualidade_ar_ppm": "co2",
}

# Every channel the sensor-type catalogue defines: the modelled six, then the two others.
ALL_CHANNELS = FEATURES + ["ph", "leaf_wetness"]

# Soil moisture (%) strictly below this marks a row "irrigate" for the model label.
LABEL_THRESHOLD = 30.0

# Soil moisture (%) strictly below this is "dry" for the device's pump rule.
DEVICE_DRY_THRESHOLD = 55.0

# Air temperature (C) strictly above this, with a valid air read, opens the vent.
VENT_AIR_TEMP = 30.0

# CO2 (ppm) strictly above this opens the vent.
VENT_CO2 = 1200.0

# Vent servo angle when open and when closed.
VENT_OPEN_ANGLE = 90
VENT_CLOSED_ANGLE = 0

# Dashboard fallback: a site with no reading in the requested window widens to these.
FALLBACK_MINUTES = [360, 1440]

DEFAULT_BUCKET = "30 seconds"
DEFAULT_FILL_LIMIT = 10
