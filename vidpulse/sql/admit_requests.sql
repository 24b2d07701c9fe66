SELECT request_id, received_ms, api_key_sha256, forwarded_for, user_agent, body
FROM requests
WHERE api_key_sha256 = '296cda6bbbb41f03e9a0ce5d55228da5244d2026786a31a223b9a55f96fecf04'
