"""Small synthetic feeds with expected results computed by hand from each job's specification."""
