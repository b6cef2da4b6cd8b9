"""Sales, product, customer and recommendation jobs for retail invoice data."""
