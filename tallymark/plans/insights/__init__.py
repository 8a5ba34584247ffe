"""Jobs that analyse scores and grades for teachers, advisers and exam schedulers."""
