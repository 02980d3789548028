-- uses: portal_presence_flags
FROM portal_presence_flags
