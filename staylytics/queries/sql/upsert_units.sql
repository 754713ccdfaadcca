SELECT * EXCLUDE (known_from) FROM ${merged_units}
