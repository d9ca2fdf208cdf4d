"""Table schemas and readers, CSV records with type inference, and uploaded CSV parsing."""
