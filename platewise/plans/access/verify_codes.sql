-- uses: login_attempts
SELECT seq, email, outcome, issue_seq FROM login_attempts
