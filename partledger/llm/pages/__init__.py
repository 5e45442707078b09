"""Extract the main content of web pages with a recurrent network that classifies each text block."""
