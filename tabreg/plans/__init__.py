"""End-to-end jobs over the hourly rental tables and the model artefacts around them."""
