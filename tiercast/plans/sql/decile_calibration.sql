SELECT * FROM calibration
