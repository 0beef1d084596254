"""Guest- and booking-level tables for model training: labels, RFM, the master table and rolling-window features."""
