"""The modelling and reporting jobs, one module per subject."""
