-- uses: login_attempts, upsert_users
SELECT seq, email AS msg_key, ts AS event_time, u.user_role, is_new, id AS user_id,
    to_json({
        event_id: derived_id(['event:user.login_success', id, seq::VARCHAR]),
        event_type: 'user.login_success', timestamp: rfc_3339(ts),
        data: {user_id: id, email: email, role: u.user_role}
    })::VARCHAR AS payload
FROM login_attempts JOIN upsert_users u USING (email)
WHERE outcome = 'OK' AND is_active
